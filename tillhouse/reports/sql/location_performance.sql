SELECT
    restaurant_id,
    (dense_rank() OVER (ORDER BY sum(order_revenue) DESC))::INT AS revenue_rank,
    count(*) AS order_count,
    count(DISTINCT order_date) AS active_sales_days,
    sum(order_revenue)::DECIMAL(20, 2) AS total_revenue,
    avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
    count(DISTINCT user_id) AS identified_customer_count,
    count(*) FILTER (is_loyalty) AS loyalty_order_count,
    (100 * loyalty_order_count / order_count)::DECIMAL(28, 9)::DECIMAL(20, 2)
        AS loyalty_order_percent
FROM gold_fact_order
GROUP BY restaurant_id
ORDER BY revenue_rank, restaurant_id
