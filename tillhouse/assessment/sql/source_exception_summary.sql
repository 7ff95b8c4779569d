WITH orphans AS (
    SELECT * FROM stripped_options ANTI JOIN stripped_lines USING (order_id, lineitem_id)
)
SELECT
    (SELECT count(*) - count(lineitem_id) FROM stripped_lines) AS rows_missing_lineitem_id,
    count(*) AS orphan_option_rows,
    count(DISTINCT order_id) AS distinct_missing_order_ids,
    count(DISTINCT (order_id, lineitem_id)) AS distinct_orphan_pairs,
    count(*) - count(DISTINCT orphans) AS duplicate_orphan_rows_after_first,
    NOT EXISTS (SELECT * FROM orphans SEMI JOIN stripped_lines USING (order_id))
        AS same_rows_fail_both_checks
FROM orphans
