WITH cells AS (
    SELECT 'extract_order_items' AS table_name, *
    FROM extract_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'extract_order_item_options', *
    FROM extract_order_item_options UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'extract_date_dim', *
    FROM extract_date_dim UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), counted AS (
    SELECT
        table_name,
        column_name,
        regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
        count(*) AS copies
    FROM cells
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0
    FROM information_schema.columns
    WHERE table_name IN ('extract_order_items', 'extract_order_item_options', 'extract_date_dim')
)
SELECT
    table_name,
    column_name,
    sum(copies)::BIGINT AS row_count,
    sum(if(text IS NULL, copies, 0))::BIGINT AS raw_null_count,
    sum(if(text = '', copies, 0))::BIGINT AS whitespace_only_count,
    raw_null_count + whitespace_only_count AS normalized_null_count,
    row_count - normalized_null_count AS non_null_count,
    count(nullif(text, '')) AS distinct_non_null,
    (100 * normalized_null_count / greatest(row_count, 1))::DECIMAL(28, 11)::DECIMAL(7, 4)
        AS null_percent,
    (100 * distinct_non_null / greatest(non_null_count, 1))::DECIMAL(28, 11)::DECIMAL(7, 4)
        AS uniqueness_percent,
    row_count > 0 AND row_count = distinct_non_null AS complete_and_unique,
    coalesce(list_sort((list(text[:80] ORDER BY copies DESC, text) FILTER (text <> ''))[:3]), [])
        AS sample_values
FROM counted
GROUP BY table_name, column_name
