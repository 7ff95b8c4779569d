SELECT
    count(*) AS identified_customers,
    count(*) FILTER (days_since_last_order > 45) AS at_risk_customers,
    count(*) FILTER (days_since_last_order <= 45) AS active_customers,
    avg(lifetime_revenue)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_customer_value,
    avg(lifetime_order_count)::DECIMAL(28, 9)::DECIMAL(20, 2) AS average_lifetime_orders
FROM customer_lifetime_measures
