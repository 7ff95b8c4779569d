WITH faults AS (
    SELECT
        file_name,
        bool_or(CASE source_table
            WHEN 'order_items' THEN times.utc IS NULL
            WHEN 'date_dim' THEN try_strptime(bare['date_key'], '%d-%m-%Y') IS NULL
                OR bare['date_key'] NOT SIMILAR TO '\d\d-\d\d-\d{4}'
        END) AS has_bad_time,
        bool_or(CASE source_table
            WHEN 'order_items' THEN (upper(bare['is_loyalty']) IN ('TRUE', 'FALSE')) IS NOT TRUE
            WHEN 'date_dim' THEN (upper(bare['is_weekend']) IN ('TRUE', 'FALSE')) IS NOT TRUE
                OR (upper(bare['is_holiday']) IN ('TRUE', 'FALSE')) IS NOT TRUE
        END) AS has_bad_flag
    FROM delivered_records
    LEFT JOIN valid_times AS times ON times.text = bare['creation_time_utc']
    GROUP BY file_name
)
SELECT
    file_name,
    source_table,
    CASE
        WHEN header IS NULL THEN 'UNREADABLE'
        WHEN expected_rows <> record_count THEN 'WRONG_ROW_COUNT'
        WHEN has_bad_time THEN 'BAD_TIME'
        WHEN has_bad_flag THEN 'BAD_FLAG'
        ELSE 'READY'
    END AS status,
    if(status = 'READY', record_count, 0) AS rows_written
FROM extract_files
LEFT JOIN readable_files USING (file_name)
LEFT JOIN faults USING (file_name)
