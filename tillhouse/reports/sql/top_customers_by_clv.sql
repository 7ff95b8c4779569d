SELECT
    user_id,
    clv_tier,
    customer_segment,
    churn_status,
    lifetime_order_count,
    lifetime_revenue,
    average_order_value,
    days_since_last_order,
    first_order_timestamp,
    last_order_timestamp
FROM gold_customer_profile
ORDER BY lifetime_revenue DESC, user_id
LIMIT 20
