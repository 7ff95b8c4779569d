SELECT cells.*, times.utc::DATE AS day
FROM (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM extract_order_items
) AS cells
LEFT JOIN valid_times AS times ON times.text = cells.creation_time_utc
