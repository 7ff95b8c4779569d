SELECT
    lookback AS rfm_lookback_days,
    threshold AS churn_threshold_days,
    CASE
        WHEN rfm_recency_score >= 4 AND rfm_frequency_score >= 4 AND rfm_monetary_score >= 4
            THEN 'VIP'
        WHEN lifetime_order_count = 1 AND days_since_last_order <= threshold THEN 'NEW_CUSTOMER'
        WHEN days_since_last_order > threshold THEN 'CHURN_RISK'
        ELSE 'OTHER_ACTIVE'
    END AS customer_segment,
    count(*) AS customer_count,
    count(*) FILTER (days_since_last_order > threshold) AS at_risk_customer_count,
    sum(lifetime_revenue)::DECIMAL(20, 2) AS total_lifetime_revenue
FROM (SELECT *, unnest([30, 45, 60, 90]) AS threshold FROM scores_by_lookback)
JOIN customer_lifetime_measures USING (user_id, days_since_last_order)
GROUP BY ALL
