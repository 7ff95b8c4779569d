WITH known AS (
    SELECT _order_date AS day FROM accepted_lines UNION SELECT date_key FROM accepted_dates
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM known
)
SELECT
    day AS date_key,
    year(day)::INT AS year,
    month(day)::INT AS month,
    weekofyear(day)::INT AS week,
    dayname(day) AS day_of_week,
    isodow(day) > 5 AS is_weekend,
    supplied.date_key IS NOT NULL AS is_supplied,
    is_holiday,
    holiday_name,
    (SELECT count(*) FROM accepted_lines WHERE _order_date = day) AS line_count
FROM days
LEFT JOIN accepted_dates AS supplied ON supplied.date_key = day
