-- The line rules, applied to the source table, to the text extract and to each stored snapshot.
WITH typed AS (
    SELECT 'source' AS origin, * FROM order_items
    UNION ALL BY NAME
    SELECT 'history' AS origin, * EXCLUDE (_run_id, _ingested_at_utc) FROM bronze_order_items
    UNION ALL BY NAME
    SELECT 'extract' AS origin, cells.* REPLACE (
        times.utc AS creation_time_utc,
        if(lower(is_loyalty) IN ('true', '1', 'false', '0'), is_loyalty::BOOLEAN, NULL)
            AS is_loyalty,
        if(item_price SIMILAR TO '-?\d{1,10}(\.\d\d?)?', item_price::DECIMAL(12, 2), NULL)
            AS item_price,
        if(item_quantity SIMILAR TO '-?\d{1,9}', item_quantity::INT, NULL) AS item_quantity
    )
    FROM (SELECT trim(COLUMNS(*), ' ') FROM extract_order_items) AS cells
    LEFT JOIN valid_times AS times ON times.text = cells.creation_time_utc
), cleaned AS (
    SELECT
        origin,
        load_date,
        nullif(trim(app_name, ' '), '') AS app_name,
        nullif(trim(restaurant_id, ' '), '') AS restaurant_id,
        creation_time_utc,
        nullif(trim(order_id, ' '), '') AS order_id,
        nullif(trim(user_id, ' '), '') AS user_id,
        nullif(trim(printed_card_number, ' '), '') AS printed_card_number,
        is_loyalty,
        upper(nullif(trim(currency, ' '), '')) AS currency,
        nullif(trim(lineitem_id, ' '), '') AS lineitem_id,
        nullif(trim(item_category, ' '), '') AS item_category,
        nullif(trim(item_name, ' '), '') AS item_name,
        item_price::DECIMAL(18, 2) AS item_price,
        item_quantity
    FROM typed
)
SELECT
    *,
    list_filter([
        CASE WHEN app_name IS NULL THEN 'MISSING_APP_NAME' END,
        CASE WHEN restaurant_id IS NULL THEN 'MISSING_RESTAURANT_ID' END,
        CASE WHEN creation_time_utc IS NULL THEN 'MISSING_OR_INVALID_CREATION_TIME_UTC' END,
        CASE WHEN order_id IS NULL THEN 'MISSING_ORDER_ID' END,
        CASE WHEN is_loyalty IS NULL THEN 'MISSING_OR_INVALID_IS_LOYALTY' END,
        CASE WHEN currency IS NULL THEN 'MISSING_CURRENCY' END,
        CASE WHEN lineitem_id IS NULL THEN 'MISSING_LINEITEM_ID'
            WHEN count(*) OVER (PARTITION BY origin, load_date, lineitem_id) > 1
            THEN 'DUPLICATE_LINEITEM_ID' END,
        CASE WHEN item_category IS NULL THEN 'MISSING_ITEM_CATEGORY' END,
        CASE WHEN item_name IS NULL THEN 'MISSING_ITEM_NAME' END,
        CASE WHEN item_price IS NULL THEN 'MISSING_OR_INVALID_ITEM_PRICE'
            WHEN item_price < 0 THEN 'NEGATIVE_ITEM_PRICE' END,
        CASE WHEN item_quantity IS NULL THEN 'MISSING_OR_INVALID_ITEM_QUANTITY'
            WHEN item_quantity <= 0 THEN 'NON_POSITIVE_ITEM_QUANTITY' END
    ], lambda code: code IS NOT NULL) AS _quality_reason_codes,
    if(len(_quality_reason_codes) = 0, 'ACCEPTED', 'QUARANTINED') AS _quality_status
FROM cleaned
