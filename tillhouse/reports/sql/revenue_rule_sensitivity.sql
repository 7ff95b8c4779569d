WITH amounts AS (
    SELECT _order_date, item_price AS price, item_quantity AS quantity, false AS is_repeat
    FROM accepted_lines
    UNION ALL
    SELECT _order_date, option_price, option_quantity, _source_repeat_occurrence_number > 1
    FROM accepted_options
    JOIN accepted_lines USING (order_id, lineitem_id)
)
SELECT
    date_trunc('month', _order_date)::DATE AS order_month,
    sum(price)::DECIMAL(20, 2) AS reported_revenue,
    (sum(price) FILTER (NOT is_repeat))::DECIMAL(20, 2) AS revenue_without_repeats,
    count(*) FILTER (is_repeat) AS repeated_option_rows,
    sum(price::DECIMAL(28, 2) * quantity)::DECIMAL(38, 2) AS revenue_times_quantity
FROM amounts
GROUP BY ALL
