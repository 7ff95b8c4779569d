WITH months AS (
    SELECT
        user_id,
        analysis_date,
        unnest(generate_series(
            date_trunc('month', min(order_date)), analysis_date, INTERVAL 1 MONTH
        )) AS month
    FROM customer_orders
    GROUP BY user_id, analysis_date
), ends AS (
    SELECT user_id, least(last_day(month), analysis_date) AS as_of_date FROM months
)
SELECT
    ends.user_id,
    as_of_date,
    cumulative_order_count,
    customer_lifetime_value,
    (as_of_date - order_date)::INT AS days_since_last_order,
    if(days_since_last_order > 45, 'AT_RISK', 'ACTIVE') AS churn_status
FROM ends
ASOF JOIN gold_customer_daily_clv AS days
    ON days.user_id = ends.user_id AND as_of_date >= order_date
