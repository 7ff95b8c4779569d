WITH pairs AS (
    SELECT load_date, previous_load_date FROM snapshot_dates WHERE previous_load_date IS NOT NULL
), later AS (
    SELECT * FROM snapshot_lines JOIN pairs USING (load_date)
), earlier AS (
    SELECT pairs.*, line.* EXCLUDE (load_date)
    FROM snapshot_lines AS line
    JOIN pairs ON line.load_date = previous_load_date
)
SELECT
    load_date,
    lineitem_id,
    previous_load_date,
    CASE
        WHEN a.order_id IS NULL THEN 'INSERTED'
        WHEN b.order_id IS NULL THEN 'DELETED'
        ELSE 'UPDATED'
    END AS change_type,
    if(change_type <> 'UPDATED', [], list_filter([
        CASE WHEN a.app_name <> b.app_name THEN 'app_name' END,
        CASE WHEN a.restaurant_id <> b.restaurant_id THEN 'restaurant_id' END,
        CASE WHEN a.creation_time_utc <> b.creation_time_utc THEN 'creation_time_utc' END,
        CASE WHEN a.order_id <> b.order_id THEN 'order_id' END,
        CASE WHEN a.user_id IS DISTINCT FROM b.user_id THEN 'user_id' END,
        CASE WHEN a.printed_card_number IS DISTINCT FROM b.printed_card_number
            THEN 'printed_card_number' END,
        CASE WHEN a.is_loyalty <> b.is_loyalty THEN 'is_loyalty' END,
        CASE WHEN a.currency <> b.currency THEN 'currency' END,
        CASE WHEN a.item_category <> b.item_category THEN 'item_category' END,
        CASE WHEN a.item_name <> b.item_name THEN 'item_name' END,
        CASE WHEN a.item_price <> b.item_price THEN 'item_price' END,
        CASE WHEN a.item_quantity <> b.item_quantity THEN 'item_quantity' END
    ], lambda name: name IS NOT NULL)) AS changed_columns,
    (coalesce(b.item_price, 0) - coalesce(a.item_price, 0))::DECIMAL(20, 2) AS item_price_change
FROM earlier AS a
FULL JOIN later AS b USING (load_date, previous_load_date, lineitem_id)
WHERE change_type <> 'UPDATED' OR len(changed_columns) > 0
