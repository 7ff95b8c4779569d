SELECT
    o.user_id,
    min(o.creation_time_utc) AS first_order_timestamp,
    max(o.creation_time_utc) AS last_order_timestamp,
    count(*) AS lifetime_order_count,
    sum(order_revenue)::DECIMAL(20, 2) AS lifetime_revenue,
    avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
    avg(gap_days)::DECIMAL(28, 9)::DECIMAL(18, 2)::DOUBLE AS average_gap_days,
    max(analysis_date) AS analysis_date,
    min(age) AS days_since_last_order,
    if(bool_or(is_loyalty), 'HAS_LOYALTY_ACTIVITY', 'NO_LOYALTY_ACTIVITY') AS loyalty_activity_group
FROM customer_orders AS o
JOIN customer_order_gaps USING (order_id)
GROUP BY o.user_id
