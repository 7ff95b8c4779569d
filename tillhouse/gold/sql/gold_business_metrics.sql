WITH conflicts AS (
    SELECT order_id
    FROM accepted_lines
    GROUP BY order_id
    HAVING count(
        DISTINCT (app_name, restaurant_id, creation_time_utc, user_id, is_loyalty, currency)
    ) > 1
), built AS (
    SELECT 'fact_order_line' AS table_name, count(*) AS size, sum(line_revenue) AS amount
    FROM gold_fact_order_line
    UNION ALL SELECT 'fact_order', count(*), sum(order_revenue) FROM gold_fact_order
    UNION ALL SELECT 'customer_daily_clv', count(*), sum(daily_revenue) FROM gold_customer_daily_clv
    UNION ALL SELECT 'customer_profile', count(*), sum(lifetime_revenue) FROM gold_customer_profile
    UNION ALL SELECT 'daily_sales', count(*), sum(total_revenue) FROM gold_daily_sales
), checked AS (
    SELECT
        *,
        NOT EXISTS (SELECT * FROM conflicts)
            AND EXISTS (SELECT * FROM accepted_options)
            AND EXISTS (SELECT * FROM accepted_dates) AS succeeds
    FROM built
)
SELECT
    table_name,
    if(succeeds, 'SUCCEEDED', 'FAILED') AS status,
    (SELECT count(*) FROM conflicts) AS inconsistent_orders,
    if(succeeds, size, NULL) AS row_count,
    if(succeeds, coalesce(amount, 0), NULL)::DECIMAL(20, 2) AS revenue
FROM checked
