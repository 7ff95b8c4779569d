SELECT
    *,
    CASE
        WHEN row_count = 0 THEN NULL
        WHEN layer = 'bronze' OR table_name IN ('date_dim', 'order_items') THEN 'run-1'
        ELSE 'run-2'
    END AS run_id
FROM daily_workflow_run
