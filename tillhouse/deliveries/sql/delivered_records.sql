-- The records of the readable files, as written and stripped, each as a map from column names.
SELECT
    file_name,
    source_table,
    record_no,
    map(header, [nullif(field, '') FOR field IN list_resize(fields, len(header))]) AS cell,
    map(header, [
        nullif(regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        FOR field IN list_resize(fields, len(header))
    ]) AS bare
FROM delivered_lines
JOIN readable_files USING (file_name)
JOIN extract_files USING (file_name)
WHERE record_no > 0
