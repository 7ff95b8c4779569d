SELECT
    order_id,
    min(app_name) AS app_name,
    min(restaurant_id) AS restaurant_id,
    min(creation_time_utc) AS creation_time_utc,
    min(order_date) AS order_date,
    min(user_id) AS user_id,
    min(is_loyalty) AS is_loyalty,
    min(currency) AS currency,
    arg_min(COLUMNS('^order_(year|month|week|day_of_week|is_weekend)$'), creation_time_utc) AS "\0",
    arg_min(date_dimension_match, creation_time_utc) AS date_dimension_match,
    arg_min(is_holiday, creation_time_utc) AS is_holiday,
    arg_min_null(holiday_name, creation_time_utc) AS holiday_name,
    sum(item_revenue)::DECIMAL(20, 2) AS item_revenue,
    sum(option_revenue)::DECIMAL(20, 2) AS option_revenue,
    sum(line_revenue)::DECIMAL(20, 2) AS order_revenue,
    count(*) AS line_count,
    sum(item_quantity)::BIGINT AS item_quantity,
    sum(option_quantity)::BIGINT AS option_quantity,
    sum(option_row_count)::BIGINT AS option_row_count,
    sum(repeated_option_occurrence_count)::BIGINT AS repeated_option_occurrence_count,
    bool_or(has_repeated_options) AS has_repeated_options,
    count(user_id) > 0 AS has_identified_customer
FROM gold_fact_order_line
GROUP BY order_id
