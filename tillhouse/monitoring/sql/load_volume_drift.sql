WITH loads AS (
    SELECT
        deployment,
        stage,
        load_date,
        try_cast(content ->> 'input_count' AS BIGINT) AS input_count,
        (100 * try_cast(content ->> 'quarantined_count' AS BIGINT) / nullif(input_count, 0))
            ::DECIMAL(28, 9)::DECIMAL(20, 2) AS quarantine_percent
    FROM latest_control_documents
    WHERE stage LIKE 'silver%' AND (content ->> 'status') = 'SUCCEEDED' AND input_count IS NOT NULL
)
SELECT
    *,
    lag(load_date) OVER own AS previous_load_date,
    (100 * input_count / nullif(lag(input_count) OVER own, 0) - 100)::DECIMAL(28, 9)::DECIMAL(20, 2)
        AS input_change_percent,
    quarantine_percent - lag(quarantine_percent) OVER own AS quarantine_change_points
FROM loads
WINDOW own AS (PARTITION BY deployment, stage ORDER BY load_date)
