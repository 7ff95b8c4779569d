SELECT
    customer_segment,
    count(*) AS customer_count,
    count(*) FILTER (churn_status = 'AT_RISK') AS at_risk_customer_count,
    avg(days_since_last_order)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_days_since_last_order,
    avg(lifetime_order_count)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_lifetime_orders,
    sum(lifetime_revenue)::DECIMAL(20, 2) AS total_lifetime_revenue,
    avg(lifetime_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_lifetime_revenue,
    avg(rfm_recency_score)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_recency_score,
    avg(rfm_frequency_score)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_frequency_score,
    avg(rfm_monetary_score)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_monetary_score
FROM gold_customer_profile
GROUP BY customer_segment
ORDER BY total_lifetime_revenue DESC, customer_segment
