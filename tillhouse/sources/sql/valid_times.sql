-- Every valid time that is written anywhere in the text deliveries, with its value in UTC.
WITH written AS (
    SELECT DISTINCT unnest(regexp_extract_all(
        text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:[0-5]\d)?'
    )) AS text
    FROM (
        SELECT creation_time_utc AS text FROM extract_order_items
        UNION ALL
        SELECT content FROM extract_files
    )
), parts AS (
    SELECT
        text,
        try_strptime(replace(text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS clock,
        rpad(regexp_extract(text, '\.(\d+)', 1), 6, '0')::INT AS microseconds,
        CASE WHEN text[-6] IN ('+', '-')
            THEN (text[-5:-4]::INT * 60 + text[-2:]::INT) * if(text[-6] = '-', -1, 1)
            ELSE 0
        END AS minutes_ahead
    FROM written
)
SELECT text, clock + to_microseconds(microseconds) - to_minutes(minutes_ahead) AS utc
FROM parts
WHERE year(clock) > 0 AND abs(minutes_ahead) <= 18 * 60
