WITH validated AS (
    SELECT 1 AS stage, 'date_dim' AS table_name, count(*) AS size,
        count(*) FILTER (_quality_status = 'ACCEPTED') AS accepted
    FROM silver_date_dim
    UNION ALL
    SELECT 2, 'order_items', count(*), count(*) FILTER (_quality_status = 'ACCEPTED')
    FROM silver_order_items
    UNION ALL
    SELECT 3, 'order_item_options', count(*), count(*) FILTER (_quality_status = 'ACCEPTED')
    FROM silver_order_item_options
), reached AS (
    SELECT
        *,
        min(size) OVER () > 0 AS is_ingested,
        is_ingested AND min(accepted) OVER (ORDER BY stage) > 0 AS is_published
    FROM validated
)
SELECT 'bronze' AS layer, table_name, if(is_ingested, size, 0) AS row_count FROM reached
UNION ALL SELECT 'silver', table_name, if(is_published, accepted, 0) FROM reached
UNION ALL SELECT 'quarantine', table_name, if(is_published, size - accepted, 0) FROM reached
UNION ALL SELECT 'gold', table_name, coalesce(row_count, 0) FROM gold_business_metrics
