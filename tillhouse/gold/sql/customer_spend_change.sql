SELECT
    user_id,
    sum(if(age <= 89, order_revenue, 0))::DECIMAL(20, 2) AS recent_period_revenue,
    sum(if(age BETWEEN 90 AND 179, order_revenue, 0))::DECIMAL(20, 2) AS prior_period_revenue,
    (100 * (recent_period_revenue - prior_period_revenue) / nullif(prior_period_revenue, 0))
        ::DECIMAL(28, 9)::DECIMAL(20, 2) AS spend_change_percent,
    if(prior_period_revenue > 0, 'COMPARABLE', 'NO_PRIOR_PERIOD_SPEND') AS spend_change_status
FROM customer_orders
GROUP BY user_id
