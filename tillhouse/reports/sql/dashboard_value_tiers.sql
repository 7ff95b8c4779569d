SELECT clv_tier, customer_count, average_lifetime_revenue, total_lifetime_revenue
FROM clv_tier_summary
