SELECT
    clv_tier,
    count(*) AS customer_count,
    avg(lifetime_order_count)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_orders,
    avg(lifetime_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_lifetime_revenue,
    sum(lifetime_revenue)::DECIMAL(20, 2) AS total_lifetime_revenue,
    (100 * sum(lifetime_revenue) / nullif(sum(sum(lifetime_revenue)) OVER (), 0))
        ::DECIMAL(28, 9)::DECIMAL(20, 2) AS identified_revenue_percent
FROM gold_customer_profile
GROUP BY clv_tier
ORDER BY max(clv_quintile) DESC
