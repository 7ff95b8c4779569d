WITH cases AS (
    SELECT DISTINCT
        load_date AS previous_load_date, lineitem_id, unnest(_quality_reason_codes) AS reason_code
    FROM validated_lines
    WHERE origin = 'history' AND lineitem_id IS NOT NULL
)
SELECT
    load_date,
    previous_load_date,
    reason_code,
    count(DISTINCT lineitem_id) AS quarantined_ids,
    count(DISTINCT lineitem_id) FILTER (_quality_status = 'ACCEPTED') AS repaired_ids,
    count(DISTINCT lineitem_id) FILTER (_quality_status = 'QUARANTINED') AS still_quarantined_ids,
    quarantined_ids - repaired_ids - still_quarantined_ids AS removed_ids
FROM cases
JOIN snapshot_dates USING (previous_load_date)
LEFT JOIN validated_lines USING (load_date, lineitem_id)
GROUP BY load_date, previous_load_date, reason_code
