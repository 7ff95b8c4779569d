-- Every delivery of an event in which a named job ended.
SELECT
    event_id,
    event_time,
    account,
    region,
    detail.*,
    detail.job_name IN (
        'orders-bronze-ingest',
        'orders-silver-date-dim',
        'orders-silver-order-items',
        'orders-silver-order-item-options',
        'orders-gold-business-metrics'
    ) AS is_watched
FROM job_events
WHERE event_source = 'aws.glue'
    AND detail_type = 'Glue Job State Change'
    AND detail.job_name IS NOT NULL
    AND detail.state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED')
