SELECT
    event_id,
    'job' AS alert_kind,
    job_name AS resource_name,
    state,
    job_run_id,
    message,
    event_time,
    region,
    account
FROM job_endings
WHERE is_watched AND state <> 'SUCCEEDED'
UNION ALL
SELECT
    event_id, 'crawler', detail.crawler_name, detail.state, NULL, NULL, event_time, region, account
FROM job_events
WHERE event_source = 'aws.glue'
    AND detail_type = 'Glue Crawler State Change'
    AND detail.state = 'Failed'
    AND detail.crawler_name = 'orders-gold-crawler'
