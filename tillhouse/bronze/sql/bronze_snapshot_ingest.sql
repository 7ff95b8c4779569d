SELECT
    name AS _source_table,
    'rds_sqlserver' AS _source_system,
    'dbo' AS _source_schema,
    '2025-02-19' AS _load_date,
    'run-1' AS _run_id,
    row_count
FROM (
    SELECT 'date_dim' AS name, count(*) AS row_count FROM date_dim
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'order_item_options', count(*) FROM order_item_options
)
