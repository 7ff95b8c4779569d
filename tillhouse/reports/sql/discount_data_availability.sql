SELECT
    count(*) AS order_count,
    count(*) FILTER (item_revenue < 0) AS orders_with_negative_item_revenue,
    count(*) FILTER (option_revenue < 0) AS orders_with_negative_option_revenue,
    count(*) FILTER (order_revenue < 0) AS orders_with_negative_total_revenue,
    'NO' AS explicit_discount_field_available,
    'NO' AS standard_price_field_available,
    'NO' AS product_cost_field_available,
    'The source fields support neither discount nor profit metrics.' AS supported_conclusion
FROM gold_fact_order
