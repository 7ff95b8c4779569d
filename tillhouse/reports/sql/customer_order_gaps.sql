SELECT
    order_id,
    user_id,
    creation_time_utc,
    row_number() OVER own AS order_number,
    lag(order_id) OVER own AS previous_order_id,
    lag(creation_time_utc) OVER own AS previous_order_timestamp,
    (order_date - lag(order_date) OVER own)::INT AS gap_days
FROM customer_orders
WINDOW own AS (PARTITION BY user_id ORDER BY creation_time_utc, order_id)
