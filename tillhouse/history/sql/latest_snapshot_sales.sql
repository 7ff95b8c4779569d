SELECT
    snapshot,
    restaurant_id,
    load_date,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(item_price)::DECIMAL(20, 2) AS item_revenue
FROM snapshot_lines
JOIN (
    SELECT 'latest' AS snapshot, max(load_date) AS load_date FROM bronze_order_items
    UNION ALL SELECT 'pinned', DATE '2025-01-01'
) USING (load_date)
GROUP BY ALL
