WITH nodes (place, node) AS (
    VALUES
        (1, 'orders-bronze-ingest'),
        (2, 'orders-silver-date-dim'),
        (3, 'orders-silver-order-items'),
        (4, 'orders-silver-order-item-options'),
        (5, 'orders-gold-business-metrics'),
        (6, 'orders-gold-crawler')
), actions AS (
    SELECT event_id, account, region, event_time, resource_name AS node, false AS ok
    FROM failure_alert_stream
    UNION
    SELECT event_id, account, region, event_time, job_name, true
    FROM job_endings
    WHERE is_watched AND state = 'SUCCEEDED'
    UNION
    SELECT event_id, account, region, event_time, detail.crawler_name, true
    FROM job_events
    WHERE event_source = 'aws.glue'
        AND detail_type = 'Glue Crawler State Change'
        AND detail.state = 'Succeeded'
        AND detail.crawler_name = 'orders-gold-crawler'
), states AS (
    SELECT
        account,
        region,
        event_time::DATE AS run_date,
        place,
        nodes.node,
        count(*) FILTER (actions.node = nodes.node AND ok) AS successes,
        count(*) FILTER (actions.node = nodes.node AND NOT ok) AS failures,
        max(event_time) FILTER (actions.node = nodes.node AND ok) AS succeeded_at,
        max(event_time) FILTER (actions.node = nodes.node AND NOT ok) AS failed_at
    FROM actions, nodes
    GROUP BY ALL
)
SELECT
    account,
    region,
    run_date,
    sum(successes)::BIGINT AS succeeded_actions,
    sum(failures)::BIGINT AS failed_actions,
    arg_min(node, place) FILTER (successes = 0 OR failed_at >= succeeded_at) AS resume_node,
    CASE
        WHEN resume_node IS NULL THEN if(failed_actions = 0, 'PASSED', 'RECOVERED')
        WHEN list_contains(list(node) FILTER (failures > 0), resume_node) THEN 'FAILED'
        ELSE 'INCOMPLETE'
    END AS verdict
FROM states
GROUP BY account, region, run_date
