-- The non-empty lines of every delivered file as lists of fields; the header is record 0.
WITH split AS (
    SELECT
        file_name,
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> ''
        ) AS lines
    FROM extract_files
), numbered AS (
    SELECT file_name, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) || ',' AS line
    FROM split
)
SELECT
    file_name,
    record_no,
    line SIMILAR TO '(("([^"]|"")*"|[^",]*),)+' AS is_well_quoted,
    [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
FROM numbered
