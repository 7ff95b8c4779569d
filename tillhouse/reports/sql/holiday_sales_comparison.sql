WITH days AS (
    SELECT
        date_key AS order_date,
        CASE WHEN is_holiday THEN 'HOLIDAY' WHEN is_weekend THEN 'WEEKEND' ELSE 'WEEKDAY' END
            AS day_type
    FROM accepted_dates
), sales AS (
    SELECT restaurant_id, day_type, order_revenue FROM gold_fact_order JOIN days USING (order_date)
), cells AS (
    SELECT DISTINCT restaurant_id, unnest(['HOLIDAY', 'WEEKEND', 'WEEKDAY']) AS day_type FROM sales
)
SELECT
    restaurant_id,
    day_type,
    calendar_days,
    count(order_revenue) AS order_count,
    coalesce(sum(order_revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    total_revenue::DOUBLE / calendar_days AS revenue_per_day
FROM cells
JOIN (SELECT day_type, count(*) AS calendar_days FROM days GROUP BY day_type) USING (day_type)
LEFT JOIN sales USING (restaurant_id, day_type)
GROUP BY restaurant_id, day_type, calendar_days
