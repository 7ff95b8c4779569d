-- The option rules, applied to the source table and to the text extract, each with its own lines.
WITH typed AS (
    SELECT 'source' AS origin, * FROM order_item_options
    UNION ALL BY NAME
    SELECT 'extract' AS origin, * REPLACE (
        if(option_price SIMILAR TO '-?\d{1,10}(\.\d\d?)?', option_price::DECIMAL(12, 2), NULL)
            AS option_price,
        if(option_quantity SIMILAR TO '-?\d{1,9}', option_quantity::INT, NULL) AS option_quantity
    )
    FROM (SELECT trim(COLUMNS(*), ' ') FROM extract_order_item_options)
), cleaned AS (
    SELECT
        origin,
        nullif(trim(COLUMNS('_id$|_name$'), ' '), ''),
        option_price::DECIMAL(18, 2) AS option_price,
        option_quantity
    FROM typed
), parents AS (
    SELECT origin, order_id, lineitem_id FROM validated_lines WHERE _quality_status = 'ACCEPTED'
)
SELECT
    o.*,
    list_filter([
        CASE WHEN o.order_id IS NULL THEN 'MISSING_ORDER_ID' END,
        CASE WHEN o.lineitem_id IS NULL THEN 'MISSING_LINEITEM_ID' END,
        CASE WHEN option_group_name IS NULL THEN 'MISSING_OPTION_GROUP_NAME' END,
        CASE WHEN option_name IS NULL THEN 'MISSING_OPTION_NAME' END,
        CASE WHEN option_price IS NULL THEN 'MISSING_OR_INVALID_OPTION_PRICE'
            WHEN option_price < 0 THEN 'NEGATIVE_OPTION_PRICE' END,
        CASE WHEN option_quantity IS NULL THEN 'MISSING_OR_INVALID_OPTION_QUANTITY'
            WHEN option_quantity <= 0 THEN 'NON_POSITIVE_OPTION_QUANTITY' END,
        CASE WHEN o.order_id IS NOT NULL AND parent_order.order_id IS NULL
            THEN 'ORPHAN_ORDER_ID' END,
        CASE WHEN o.order_id IS NOT NULL AND o.lineitem_id IS NOT NULL AND line.order_id IS NULL
            THEN 'ORPHAN_ORDER_LINEITEM' END
    ], lambda code: code IS NOT NULL) AS _quality_reason_codes,
    if(len(_quality_reason_codes) = 0, 'ACCEPTED', 'QUARANTINED') AS _quality_status
FROM cleaned AS o
LEFT JOIN (SELECT DISTINCT origin, order_id FROM parents) AS parent_order
    ON parent_order.origin = o.origin AND parent_order.order_id = o.order_id
LEFT JOIN parents AS line
    ON line.origin = o.origin AND line.order_id = o.order_id AND line.lineitem_id = o.lineitem_id
