WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY item_name) AS orders
    FROM (SELECT DISTINCT order_id, item_name FROM accepted_lines)
)
SELECT
    a.item_name AS item_a,
    b.item_name AS item_b,
    count(*) AS pair_orders,
    a.orders AS item_a_orders,
    b.orders AS item_b_orders,
    count(*) / a.orders AS confidence_a_to_b,
    count(*) / b.orders AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT order_id) FROM entries) / (a.orders * b.orders) AS lift
FROM entries AS a
JOIN entries AS b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.orders, b.orders
HAVING count(*) >= 5
