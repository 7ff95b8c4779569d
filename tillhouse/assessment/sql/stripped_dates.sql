SELECT
    *,
    if(date_key SIMILAR TO '\d\d-\d\d-\d{4}', try_strptime(date_key, '%d-%m-%Y')::DATE, NULL) AS day
FROM (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM extract_date_dim
)
