SELECT
    user_id,
    sum(order_revenue)::DECIMAL(20, 2) AS lifetime_revenue,
    (ntile(5) OVER (ORDER BY sum(order_revenue), user_id))::INT AS clv_quintile,
    CASE clv_quintile WHEN 5 THEN 'HIGH' WHEN 1 THEN 'LOW' ELSE 'MEDIUM' END AS clv_tier
FROM customer_orders
GROUP BY user_id
