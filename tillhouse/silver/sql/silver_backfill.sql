WITH snapshots AS (
    SELECT
        load_date,
        count(*) AS input_count,
        count(*) FILTER (line._quality_status = 'ACCEPTED') AS accepted,
        sum(item_price) FILTER (line._quality_status = 'ACCEPTED') AS revenue,
        count(*) FILTER (date_key IS NULL) AS outside,
        accepted > 0 AND EXISTS (SELECT * FROM accepted_dates) AS succeeds
    FROM validated_lines AS line
    LEFT JOIN accepted_dates ON date_key = creation_time_utc::DATE
    WHERE origin = 'history'
    GROUP BY load_date
)
SELECT
    load_date,
    if(succeeds, 'SUCCEEDED', 'FAILED') AS status,
    input_count,
    if(succeeds, accepted, NULL) AS accepted_count,
    if(succeeds, input_count - accepted, NULL) AS quarantined_count,
    if(succeeds, revenue, NULL)::DECIMAL(20, 2) AS accepted_item_revenue,
    if(succeeds, outside, NULL) AS outside_dimension_count
FROM snapshots
