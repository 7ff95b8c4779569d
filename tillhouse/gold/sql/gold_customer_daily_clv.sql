SELECT
    user_id,
    order_date,
    count(*) AS daily_order_count,
    sum(item_revenue)::DECIMAL(20, 2) AS daily_item_revenue,
    sum(option_revenue)::DECIMAL(20, 2) AS daily_option_revenue,
    sum(order_revenue)::DECIMAL(20, 2) AS daily_revenue,
    (sum(count(*)) OVER so_far)::BIGINT AS cumulative_order_count,
    (sum(sum(order_revenue)) OVER so_far)::DECIMAL(20, 2) AS customer_lifetime_value,
    analysis_date
FROM customer_orders
GROUP BY user_id, order_date, analysis_date
WINDOW so_far AS (PARTITION BY user_id ORDER BY order_date)
