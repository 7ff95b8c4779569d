WITH customers AS (
    SELECT is_loyalty, count(*) AS visits, sum(order_revenue) AS spent
    FROM customer_orders
    GROUP BY is_loyalty, user_id
), identified AS (
    SELECT
        is_loyalty,
        count(*) AS identified_customer_count,
        count(*) FILTER (visits > 1) AS repeat_customer_count,
        avg(visits)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_orders_per_customer,
        avg(spent)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_revenue_per_customer
    FROM customers
    GROUP BY is_loyalty
), everyone AS (
    SELECT
        is_loyalty,
        count(*) AS order_count,
        sum(order_revenue)::DECIMAL(20, 2) AS total_revenue,
        avg(order_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_order_value,
        count(*) FILTER (user_id IS NULL) AS orders_without_user_id
    FROM gold_fact_order
    GROUP BY is_loyalty
)
SELECT if(is_loyalty, 'LOYALTY_ORDER', 'NON_LOYALTY_ORDER') AS loyalty_group, * EXCLUDE (is_loyalty)
FROM everyone
LEFT JOIN identified USING (is_loyalty)
ORDER BY loyalty_group
