SELECT
    file_name,
    record_no,
    cell['app_name'] AS app_name,
    cell['restaurant_id'] AS restaurant_id,
    cell['creation_time_utc'] AS creation_time_utc,
    cell['order_id'] AS order_id,
    cell['user_id'] AS user_id,
    cell['printed_card_number'] AS printed_card_number,
    cell['is_loyalty'] AS is_loyalty,
    cell['currency'] AS currency,
    cell['lineitem_id'] AS lineitem_id,
    cell['item_category'] AS item_category,
    cell['item_name'] AS item_name,
    cell['item_price'] AS item_price,
    cell['item_quantity'] AS item_quantity
FROM delivered_records
WHERE source_table = 'order_items'
