SELECT
    _order_date AS order_date,
    if(reasons = 0, 'ACCEPTED', 'QUARANTINED') AS quality_status,
    count(*) AS line_count,
    sum(item_price)::DECIMAL(20, 2) AS item_amount,
    sum(reasons)::BIGINT AS reason_count
FROM (
    SELECT
        *,
        len(list_filter(_quality_reason_codes, lambda code: code <> 'DUPLICATE_LINEITEM_ID'))
            AS reasons
    FROM silver_order_items
)
GROUP BY ALL
