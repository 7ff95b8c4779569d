SELECT
    load_date,
    lag(load_date) OVER (ORDER BY load_date) AS previous_load_date,
    load_date = max(load_date) OVER () AS is_latest
FROM bronze_order_items
GROUP BY load_date
