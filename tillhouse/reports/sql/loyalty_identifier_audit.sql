SELECT
    is_loyalty,
    user_id IS NOT NULL AS has_user_id,
    printed_card_number IS NOT NULL AS has_card,
    count(*) AS line_count,
    sum(item_price)::DECIMAL(20, 2) AS item_revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count,
    count(DISTINCT printed_card_number) AS card_count
FROM accepted_lines
GROUP BY ALL
