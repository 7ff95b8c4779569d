SELECT original.* REPLACE (
    strftime(times.utc, '%Y-%m-%d %H:%M:%S.%f')[:23] AS creation_time_utc,
    if(upper(bare['is_loyalty']) = 'TRUE', '1', '0') AS is_loyalty
)
FROM csv_extract_read AS original
JOIN delivered_records USING (file_name, record_no)
JOIN load_file_preparation USING (file_name)
JOIN valid_times AS times ON times.text = bare['creation_time_utc']
WHERE status = 'READY'
