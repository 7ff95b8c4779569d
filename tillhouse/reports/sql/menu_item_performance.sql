SELECT
    item_category,
    item_name,
    count(*) AS line_count,
    sum(item_quantity)::BIGINT AS units_sold,
    sum(line_revenue)::DECIMAL(20, 2) AS total_revenue,
    sum(option_revenue)::DECIMAL(20, 2) AS option_revenue,
    (total_revenue / units_sold)::DECIMAL(28, 9)::DECIMAL(20, 2) AS revenue_per_unit,
    avg(if(line_revenue > item_revenue, 100, 0))::DECIMAL(28, 9)::DECIMAL(20, 2)
        AS paid_option_percent,
    max(order_date) AS last_sold_date
FROM gold_fact_order_line
GROUP BY item_category, item_name
