SELECT
    user_id,
    count(DISTINCT order_id) AS lifetime_order_count,
    sum(line_revenue)::DECIMAL(20, 2) AS lifetime_revenue,
    min(creation_time_utc) AS first_order_timestamp,
    max(creation_time_utc) AS last_order_timestamp
FROM gold_fact_order_line
WHERE user_id IS NOT NULL
GROUP BY user_id
