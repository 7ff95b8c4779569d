SELECT
    order_year,
    order_month,
    count(*) AS order_count,
    sum(item_revenue)::DECIMAL(20, 2) AS item_revenue,
    sum(option_revenue)::DECIMAL(20, 2) AS option_revenue,
    sum(order_revenue)::DECIMAL(20, 2) AS total_revenue,
    avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
    count(user_id) AS identified_customer_orders,
    count(*) FILTER (is_loyalty) AS loyalty_orders
FROM gold_fact_order
GROUP BY ALL
ORDER BY order_year, order_month
