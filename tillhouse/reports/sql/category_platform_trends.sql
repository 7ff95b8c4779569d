WITH mix AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        item_category,
        app_name,
        count(*) AS line_count,
        sum(item_quantity)::BIGINT AS units_sold,
        count(DISTINCT order_id) AS order_count,
        sum(line_revenue)::DECIMAL(20, 2) AS total_revenue
    FROM gold_fact_order_line
    GROUP BY 1, 2, 3
)
SELECT
    *,
    (100 * total_revenue)::DOUBLE
        / nullif(sum(total_revenue) OVER (PARTITION BY order_month), 0)::DOUBLE
        AS revenue_share_percent
FROM mix
