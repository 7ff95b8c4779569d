SELECT
    order_date,
    restaurant_id,
    app_name,
    item_category,
    is_loyalty,
    currency,
    order_year,
    order_month,
    order_week,
    order_day_of_week,
    order_is_weekend,
    date_dimension_match,
    is_holiday,
    holiday_name,
    sum(item_revenue)::DECIMAL(20, 2) AS item_revenue,
    sum(option_revenue)::DECIMAL(20, 2) AS option_revenue,
    sum(line_revenue)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    sum(item_quantity)::BIGINT AS units_sold,
    count(DISTINCT user_id) AS identified_customer_count,
    sum(option_row_count)::BIGINT AS option_row_count,
    sum(repeated_option_occurrence_count)::BIGINT AS repeated_option_occurrence_count
FROM gold_fact_order_line
GROUP BY ALL
