SELECT
    year(day)::INT AS order_year,
    count(*) AS order_item_rows,
    count(is_supplied) AS matched_date_rows,
    order_item_rows - matched_date_rows AS unmatched_date_rows,
    (100 * matched_date_rows / order_item_rows)::DECIMAL(28, 11)::DECIMAL(7, 4)
        AS match_rate_percent
FROM stripped_lines
LEFT JOIN (SELECT DISTINCT day, true AS is_supplied FROM stripped_dates) USING (day)
GROUP BY order_year
