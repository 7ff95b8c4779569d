SELECT * EXCLUDE (daily_item_revenue, daily_option_revenue, analysis_date)
FROM gold_customer_daily_clv
WHERE user_id = (
    SELECT user_id FROM customer_clv_tiers ORDER BY lifetime_revenue DESC, user_id LIMIT 1
)
ORDER BY order_date
