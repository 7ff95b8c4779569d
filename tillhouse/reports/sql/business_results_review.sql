SELECT *
FROM (
    SELECT
        any_value(user_id) AS user_id,
        count(*) AS active_order_dates,
        min(order_date) AS first_order_date,
        max(order_date) AS latest_order_date,
        max(cumulative_order_count) AS final_cumulative_orders,
        max(customer_lifetime_value) AS final_customer_lifetime_value
    FROM top_customer_clv_evolution
)
POSITIONAL JOIN (
    SELECT
        strftime(min(order_date), '%Y-%m') AS first_month,
        strftime(max(order_date), '%Y-%m') AS last_month,
        count(DISTINCT (order_year, order_month)) AS months_present,
        count(*) AS total_orders,
        coalesce(sum(order_revenue), 0)::DECIMAL(20, 2) AS total_revenue
    FROM gold_fact_order
)
