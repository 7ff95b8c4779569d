SELECT
    sum(order_revenue)::DECIMAL(20, 2) AS total_revenue,
    count(*) AS total_orders,
    sum(item_quantity)::BIGINT AS units_sold,
    avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    count(DISTINCT restaurant_id) AS total_locations,
    (total_revenue / total_locations)::DECIMAL(28, 9)::DECIMAL(20, 2)
        AS average_revenue_per_location
FROM gold_fact_order
