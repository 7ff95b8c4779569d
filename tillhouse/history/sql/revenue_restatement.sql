SELECT
    pair.load_date,
    date_trunc('month', creation_time_utc)::DATE AS order_month,
    previous_load_date,
    count(*) FILTER (line.load_date = previous_load_date) AS previous_line_count,
    count(*) FILTER (line.load_date = pair.load_date) AS line_count,
    sum(if(line.load_date = previous_load_date, item_price, 0))::DECIMAL(20, 2)
        AS previous_item_revenue,
    sum(if(line.load_date = pair.load_date, item_price, 0))::DECIMAL(20, 2) AS item_revenue,
    (item_revenue - previous_item_revenue)::DECIMAL(20, 2) AS revenue_change
FROM snapshot_dates AS pair
JOIN snapshot_lines AS line ON line.load_date IN (pair.load_date, previous_load_date)
WHERE creation_time_utc < previous_load_date
GROUP BY 1, 2, 3
