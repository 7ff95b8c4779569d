SELECT
    _order_date AS order_date,
    restaurant_id,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(item_quantity)::BIGINT AS units_sold,
    sum(item_price)::DECIMAL(20, 2) AS item_revenue
FROM accepted_lines
GROUP BY ALL
