SELECT
    (SELECT count(*) FROM gold_fact_order_line) AS fact_order_line_rows,
    (SELECT count(*) FROM gold_fact_order) AS fact_order_rows,
    (SELECT count(*) FROM customer_orders) AS identified_order_rows,
    (SELECT count(*) FROM gold_customer_daily_clv) AS customer_daily_clv_rows,
    (SELECT count(*) FROM gold_customer_profile) AS customer_profile_rows,
    (SELECT count(*) FROM gold_daily_sales) AS daily_sales_rows,
    coalesce(COLUMNS(*), 0)::DECIMAL(20, 2)
FROM (
    SELECT
        (SELECT sum(item_revenue) FROM gold_fact_order_line) AS item_revenue,
        (SELECT sum(option_revenue) FROM gold_fact_order_line) AS option_revenue,
        (SELECT sum(line_revenue) FROM gold_fact_order_line) AS line_revenue,
        (SELECT sum(order_revenue) FROM gold_fact_order) AS order_revenue,
        (SELECT sum(order_revenue) FROM customer_orders) AS identified_order_revenue,
        (SELECT sum(lifetime_revenue) FROM gold_customer_profile) AS customer_lifetime_revenue,
        (SELECT sum(total_revenue) FROM gold_daily_sales) AS daily_sales_revenue
)
