SELECT
    app_name,
    count(*) AS order_count,
    sum(order_revenue)::DECIMAL(20, 2) AS total_revenue,
    avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
    count(DISTINCT user_id) AS identified_customer_count
FROM gold_fact_order
GROUP BY app_name
ORDER BY total_revenue DESC, app_name
