SELECT
    if(is_loyalty, 'Loyalty', 'Non-Loyalty') AS order_type,
    count(*) AS order_count,
    sum(order_revenue)::DECIMAL(20, 2) AS total_revenue,
    avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
    count(user_id) AS identified_customer_orders,
    (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 9)::DECIMAL(20, 2) AS order_share_percent,
    (100 * sum(order_revenue) / nullif(sum(sum(order_revenue)) OVER (), 0))
        ::DECIMAL(28, 9)::DECIMAL(20, 2) AS revenue_share_percent
FROM gold_fact_order
GROUP BY is_loyalty
