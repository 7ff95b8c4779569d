SELECT
    event_time::DATE AS event_date,
    account,
    job_name,
    count(DISTINCT event_id) FILTER (state = 'SUCCEEDED') AS succeeded_count,
    count(DISTINCT event_id) FILTER (state = 'FAILED') AS failed_count,
    count(DISTINCT event_id) FILTER (state = 'TIMEOUT') AS timeout_count,
    count(DISTINCT event_id) FILTER (state = 'STOPPED') AS stopped_count,
    max(event_time) FILTER (state <> 'SUCCEEDED') AS last_failure_time
FROM job_endings
GROUP BY ALL
