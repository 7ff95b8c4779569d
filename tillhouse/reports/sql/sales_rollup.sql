SELECT
    ['location_category', 'location', 'category', 'total'][
        grouping(restaurant_id, item_category) + 1
    ] AS level,
    restaurant_id,
    item_category,
    count(*) AS line_count,
    coalesce(sum(item_quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(line_revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count
FROM gold_fact_order_line
GROUP BY CUBE (restaurant_id, item_category)
