WITH days AS (
    SELECT
        load_date,
        user_id,
        creation_time_utc::DATE AS order_date,
        count(DISTINCT order_id) AS daily_order_count,
        sum(item_price)::DECIMAL(20, 2) AS daily_revenue
    FROM snapshot_lines
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT
        *,
        (sum(daily_order_count) OVER so_far)::BIGINT AS cumulative_order_count,
        (sum(daily_revenue) OVER so_far)::DECIMAL(20, 2) AS customer_lifetime_value
    FROM days
    WINDOW so_far AS (PARTITION BY load_date, user_id ORDER BY order_date)
)
SELECT
    b.* EXCLUDE (load_date),
    CASE
        WHEN a.user_id IS NULL THEN 'INSERTED'
        WHEN a.daily_order_count = b.daily_order_count
            AND a.daily_revenue = b.daily_revenue
            AND a.cumulative_order_count = b.cumulative_order_count
            AND a.customer_lifetime_value = b.customer_lifetime_value THEN 'UNCHANGED'
        ELSE 'UPDATED'
    END AS change_type
FROM running AS b
JOIN snapshot_dates USING (load_date)
LEFT JOIN running AS a
    ON a.load_date = previous_load_date AND a.user_id = b.user_id AND a.order_date = b.order_date
WHERE is_latest
