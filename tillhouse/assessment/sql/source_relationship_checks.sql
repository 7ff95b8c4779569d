WITH pairs AS (
    SELECT DISTINCT order_id, lineitem_id, true AS is_line
    FROM stripped_lines
    WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
), counted (relationship_name, children, complete, parents, matched) AS (
    SELECT
        'option_order_to_order',
        count(*),
        count(order_id),
        (SELECT count(DISTINCT order_id) FROM stripped_lines),
        count(*) FILTER (order_id IN (SELECT order_id FROM stripped_lines))
    FROM stripped_options
    UNION ALL
    SELECT
        'option_lineitem_to_order_lineitem',
        count(*),
        count(order_id || lineitem_id),
        (SELECT count(*) FROM pairs),
        count(is_line)
    FROM stripped_options
    LEFT JOIN pairs USING (order_id, lineitem_id)
    UNION ALL
    SELECT
        'order_date_to_date_dimension',
        count(*),
        count(day),
        (SELECT count(DISTINCT day) FROM stripped_dates),
        count(*) FILTER (day IN (SELECT day FROM stripped_dates))
    FROM stripped_lines
)
SELECT
    relationship_name,
    children AS child_row_count,
    children - complete AS child_rows_with_missing_key,
    complete AS complete_child_rows,
    parents AS parent_distinct_keys,
    matched AS matched_child_rows,
    complete - matched AS unmatched_child_rows,
    (100 * matched / greatest(complete, 1))::DECIMAL(28, 11)::DECIMAL(7, 4) AS match_rate_percent
FROM counted
