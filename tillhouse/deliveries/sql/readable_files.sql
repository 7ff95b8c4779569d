WITH shapes AS (
    SELECT
        file_name,
        count(*) - 1 AS record_count,
        bool_and(is_well_quoted) AS is_well_quoted,
        max(len(fields)) AS widest,
        [
            lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            FOR name IN arg_min(fields, record_no)
        ] AS header
    FROM delivered_lines
    GROUP BY file_name
)
SELECT file_name, header, record_count
FROM shapes
WHERE is_well_quoted AND widest = len(header) AND list_unique(header) = len(header)
