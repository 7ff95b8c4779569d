SELECT
    failure.event_id,
    failure.account,
    failure.region,
    failure.job_name,
    failure.state,
    failure.event_time AS failed_at,
    success.event_time AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS recovery_seconds
FROM (SELECT DISTINCT * FROM job_endings WHERE is_watched AND state <> 'SUCCEEDED') AS failure
ASOF LEFT JOIN (SELECT * FROM job_endings WHERE state = 'SUCCEEDED') AS success
    ON success.account = failure.account
    AND success.region = failure.region
    AND success.job_name = failure.job_name
    AND failure.event_time < success.event_time
