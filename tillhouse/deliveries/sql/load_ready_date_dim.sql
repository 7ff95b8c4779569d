SELECT
    file_name,
    record_no,
    strftime(try_strptime(bare['date_key'], '%d-%m-%Y'), '%Y-%m-%d') AS date_key,
    cell['year'] AS year,
    cell['month'] AS month,
    cell['week'] AS week,
    cell['day_of_week'] AS day_of_week,
    if(upper(bare['is_weekend']) = 'TRUE', '1', '0') AS is_weekend,
    if(upper(bare['is_holiday']) = 'TRUE', '1', '0') AS is_holiday,
    cell['holiday_name'] AS holiday_name
FROM delivered_records
JOIN load_file_preparation USING (file_name, source_table)
WHERE source_table = 'date_dim' AND status = 'READY'
