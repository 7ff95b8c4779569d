WITH per_line AS (
    SELECT
        order_id,
        lineitem_id,
        sum(option_price) AS price,
        sum(option_quantity) AS quantity,
        count(*) AS row_count,
        count(*) FILTER (_source_repeat_occurrence_number > 1) AS repeats
    FROM accepted_options
    GROUP BY ALL
)
SELECT
    lineitem_id,
    order_id,
    app_name,
    restaurant_id,
    creation_time_utc,
    _order_date AS order_date,
    user_id,
    printed_card_number,
    is_loyalty,
    currency,
    item_category,
    item_name,
    item_price::DECIMAL(20, 2) AS item_revenue,
    item_quantity::BIGINT AS item_quantity,
    coalesce(price, 0)::DECIMAL(20, 2) AS option_revenue,
    coalesce(quantity, 0)::BIGINT AS option_quantity,
    coalesce(row_count, 0) AS option_row_count,
    coalesce(repeats, 0) AS repeated_option_occurrence_count,
    coalesce(repeats > 0, false) AS has_repeated_options,
    (item_revenue + option_revenue)::DECIMAL(20, 2) AS line_revenue,
    _date_dimension_match AS date_dimension_match,
    _quality_flag_codes AS silver_quality_flag_codes,
    year(_order_date)::INT AS order_year,
    month(_order_date)::INT AS order_month,
    weekofyear(_order_date)::INT AS order_week,
    dayname(_order_date) AS order_day_of_week,
    isodow(_order_date) > 5 AS order_is_weekend,
    coalesce(is_holiday, false) AS is_holiday,
    holiday_name
FROM accepted_lines
LEFT JOIN per_line USING (order_id, lineitem_id)
LEFT JOIN accepted_dates ON date_key = _order_date
