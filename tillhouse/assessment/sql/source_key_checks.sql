WITH keys (table_name, candidate_name, parts) AS (
    SELECT 'extract_order_items', 'lineitem_id', [lineitem_id] FROM stripped_lines
    UNION ALL
    SELECT 'extract_order_items', 'order_id_and_lineitem_id', [order_id, lineitem_id]
    FROM stripped_lines
    UNION ALL
    SELECT 'extract_order_item_options', 'order_id_and_lineitem_id', [order_id, lineitem_id]
    FROM stripped_options
    UNION ALL
    SELECT 'extract_order_item_options', 'order_lineitem_group_and_option', [*COLUMNS('_id|_name')]
    FROM stripped_options
    UNION ALL
    SELECT 'extract_order_item_options', 'all_source_columns', [*COLUMNS(*)] FROM stripped_options
    UNION ALL
    SELECT 'extract_date_dim', 'date_key', [date_key] FROM stripped_dates
), marked AS (
    SELECT
        *,
        list_count(parts) = len(parts) AS is_complete,
        count(*) OVER (PARTITION BY table_name, candidate_name, parts) AS copies
    FROM keys
)
SELECT
    table_name,
    candidate_name,
    count(parts) AS row_count,
    count(*) FILTER (NOT is_complete) AS rows_with_missing_key,
    count(*) FILTER (is_complete) AS complete_key_rows,
    count(DISTINCT parts) FILTER (is_complete) AS distinct_key_combinations,
    complete_key_rows - distinct_key_combinations AS duplicate_rows_after_first,
    count(*) FILTER (is_complete AND copies > 1) AS rows_in_duplicate_groups,
    row_count > 0 AND row_count = distinct_key_combinations AS complete_and_unique
FROM (
    VALUES
        ('extract_order_items', 'lineitem_id'),
        ('extract_order_items', 'order_id_and_lineitem_id'),
        ('extract_order_item_options', 'order_id_and_lineitem_id'),
        ('extract_order_item_options', 'order_lineitem_group_and_option'),
        ('extract_order_item_options', 'all_source_columns'),
        ('extract_date_dim', 'date_key')
) AS candidates (table_name, candidate_name)
LEFT JOIN marked USING (table_name, candidate_name)
GROUP BY table_name, candidate_name
