WITH discounts AS (
    SELECT order_id, -sum(option_price) AS discount
    FROM silver_order_item_options
    WHERE _quality_reason_codes = ['NEGATIVE_OPTION_PRICE']
    GROUP BY order_id
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    if(discount IS NULL, 'FULL_PRICE', 'DISCOUNTED') AS order_type,
    count(*) AS order_count,
    count(DISTINCT user_id) AS customer_count,
    sum(order_revenue)::DECIMAL(20, 2) AS gross_revenue,
    coalesce(sum(discount), 0)::DECIMAL(20, 2) AS discount_amount,
    (gross_revenue - discount_amount)::DECIMAL(20, 2) AS net_revenue,
    net_revenue::DOUBLE / order_count AS average_net_order_value
FROM gold_fact_order
LEFT JOIN discounts USING (order_id)
GROUP BY 1, 2
