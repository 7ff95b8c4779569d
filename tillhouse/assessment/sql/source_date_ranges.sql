SELECT
    'extract_order_items' AS table_name,
    min(day) AS minimum_date,
    max(day) AS maximum_date,
    count(DISTINCT day) AS distinct_dates,
    count(*) - count(day) AS invalid_or_missing_dates
FROM stripped_lines
UNION ALL
SELECT 'extract_date_dim', min(day), max(day), count(DISTINCT day), count(*) - count(day)
FROM stripped_dates
