WITH members AS (
    SELECT
        user_id,
        date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(order_date))) AS cohort_size
    FROM customer_orders
    GROUP BY user_id
), cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INT AS months_since_first,
        cohort_size,
        count(DISTINCT user_id) AS active_customers,
        sum(order_revenue)::DECIMAL(20, 2) AS revenue
    FROM customer_orders
    JOIN members USING (user_id)
    GROUP BY ALL
)
SELECT
    *,
    100 * active_customers / cohort_size AS retention_percent,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_first))::DOUBLE
        / cohort_size AS cumulative_value_per_customer
FROM cells
