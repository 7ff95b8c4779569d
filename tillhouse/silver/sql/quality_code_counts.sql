WITH validated AS (
    SELECT 'date_dim' AS table_name, COLUMNS('^_quality') FROM silver_date_dim
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, COLUMNS('^_quality') FROM silver_order_items
    UNION ALL BY NAME
    SELECT 'order_item_options' AS table_name, COLUMNS('^_quality') FROM silver_order_item_options
)
SELECT table_name, kind, code, count(*) AS row_count
FROM (
    SELECT table_name, 'status' AS kind, _quality_status AS code FROM validated
    UNION ALL SELECT table_name, 'reason', unnest(_quality_reason_codes) FROM validated
    UNION ALL SELECT table_name, 'flag', unnest(_quality_flag_codes) FROM validated
)
GROUP BY ALL
