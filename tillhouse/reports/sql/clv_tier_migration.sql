WITH earlier AS (
    SELECT
        user_id,
        sum(order_revenue) AS revenue,
        ['LOW', 'MEDIUM', 'MEDIUM', 'MEDIUM', 'HIGH'][
            ntile(5) OVER (ORDER BY sum(order_revenue), user_id)
        ] AS tier
    FROM customer_orders
    WHERE age >= 90
    GROUP BY user_id
)
SELECT
    coalesce(tier, 'NONE') AS previous_tier,
    clv_tier AS current_tier,
    count(*) AS customer_count,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS previous_revenue,
    sum(lifetime_revenue)::DECIMAL(20, 2) AS current_revenue
FROM customer_clv_tiers
LEFT JOIN earlier USING (user_id)
GROUP BY ALL
