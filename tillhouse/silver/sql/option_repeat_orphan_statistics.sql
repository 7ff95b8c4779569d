WITH marked AS (
    SELECT
        order_id,
        lineitem_id,
        _source_repeat_group_size AS size,
        _source_repeat_occurrence_number AS occurrence,
        list_contains(_quality_reason_codes, 'ORPHAN_ORDER_LINEITEM') AS is_orphan
    FROM silver_order_item_options
)
SELECT
    count(*) FILTER (occurrence = 2) AS repeated_groups,
    count(*) FILTER (size > 1) AS rows_in_repeated_groups,
    count(*) FILTER (occurrence > 1) AS repeated_rows_after_first,
    coalesce(max(size), 1) AS maximum_repeat_group_size,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT order_id) FILTER (is_orphan) AS distinct_orphan_order_ids,
    count(DISTINCT (order_id, lineitem_id)) FILTER (is_orphan) AS distinct_orphan_pairs,
    (SELECT count(DISTINCT order_id) FROM accepted_lines) AS parent_order_count,
    (SELECT count(DISTINCT (order_id, lineitem_id)) FROM accepted_lines) AS parent_pair_count
FROM marked
