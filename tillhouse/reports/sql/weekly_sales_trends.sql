WITH weeks AS (
    SELECT
        restaurant_id,
        date_trunc('week', order_date)::DATE AS week_start,
        isoyear(order_date)::INT AS iso_year,
        order_week AS iso_week,
        count(*) AS order_count,
        sum(order_revenue)::DECIMAL(20, 2) AS total_revenue
    FROM gold_fact_order
    GROUP BY ALL
)
SELECT
    own.*,
    coalesce(earlier.total_revenue, 0)::DECIMAL(20, 2) AS previous_week_revenue,
    (100 * (own.total_revenue - previous_week_revenue))::DOUBLE
        / nullif(previous_week_revenue, 0)::DOUBLE AS revenue_change_percent
FROM weeks AS own
LEFT JOIN weeks AS earlier
    ON earlier.restaurant_id = own.restaurant_id AND earlier.week_start = own.week_start - 7
