SELECT
    lifetime.*,
    spend.* EXCLUDE (user_id),
    scores.* EXCLUDE (user_id, days_since_last_order),
    clv_quintile,
    clv_tier,
    if(lifetime.days_since_last_order > 45, 'AT_RISK', 'ACTIVE') AS churn_status,
    CASE
        WHEN rfm_recency_score >= 4 AND rfm_frequency_score >= 4 AND rfm_monetary_score >= 4
            THEN 'VIP'
        WHEN lifetime_order_count = 1 AND churn_status = 'ACTIVE' THEN 'NEW_CUSTOMER'
        WHEN churn_status = 'AT_RISK' THEN 'CHURN_RISK'
        ELSE 'OTHER_ACTIVE'
    END AS customer_segment,
    365 AS rfm_lookback_days,
    90 AS spend_period_days,
    45 AS churn_threshold_days
FROM customer_lifetime_measures AS lifetime
JOIN customer_spend_change AS spend USING (user_id)
JOIN customer_rfm_scores AS scores USING (user_id)
JOIN customer_clv_tiers USING (user_id)
