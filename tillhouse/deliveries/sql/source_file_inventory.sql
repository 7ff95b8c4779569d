WITH repeats AS (
    SELECT
        file_name,
        count(*) - count(DISTINCT cell) AS exact,
        count(*) FILTER (copies > 1) AS in_groups,
        count(*) - count(DISTINCT bare) AS normalized
    FROM (SELECT *, count(*) OVER (PARTITION BY file_name, cell) AS copies FROM delivered_records)
    GROUP BY file_name
    UNION ALL
    SELECT file_name, 0, 0, 0 FROM readable_files WHERE record_count = 0
), declared AS (
    SELECT table_name AS source_table, list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE table_name IN ('order_items', 'order_item_options', 'date_dim')
    GROUP BY table_name
)
SELECT
    file_name,
    strlen(content) AS size_bytes,
    sha256(content) AS sha256,
    expected_rows,
    header IS NOT NULL AS readable,
    record_count AS actual_row_count,
    CASE
        WHEN NOT readable THEN NULL
        WHEN expected_rows IS NULL THEN 'not provided'
        ELSE if(expected_rows = record_count, 'yes', 'no')
    END AS row_count_matches,
    len(header)::INT AS column_count,
    if(readable, [name FOR name IN coalesce(expected, []) IF NOT list_contains(header, name)], NULL)
        AS missing_columns,
    [name FOR name IN header IF NOT list_contains(coalesce(expected, []), name)]
        AS unexpected_columns,
    exact AS duplicate_rows_after_first,
    in_groups AS rows_in_duplicate_groups,
    normalized AS normalized_duplicate_rows_after_first
FROM extract_files
LEFT JOIN readable_files USING (file_name)
LEFT JOIN repeats USING (file_name)
LEFT JOIN declared USING (source_table)
