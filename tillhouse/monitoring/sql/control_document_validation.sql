SELECT
    deployment,
    load_date,
    stage,
    CASE
        WHEN object_key IS NULL THEN 'MISSING'
        WHEN content IS NULL THEN 'UNREADABLE'
        WHEN (content ->> 'status') IS DISTINCT FROM 'SUCCEEDED' THEN 'NOT_SUCCEEDED'
        WHEN (content -> 'reconciliation_passed')::VARCHAR = 'false' THEN 'RECONCILIATION_FAILED'
        ELSE 'OK'
    END AS verdict,
    object_key,
    if(json_type(content, 'run_id') = 'VARCHAR', content ->> 'run_id', NULL) AS run_id,
    bool_and(verdict = 'OK') OVER (PARTITION BY deployment, load_date) AS run_valid
FROM latest_control_documents
