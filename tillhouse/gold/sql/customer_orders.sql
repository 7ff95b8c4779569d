-- The orders of identified customers, with their age in days on the analysis date.
SELECT *, max(order_date) OVER () AS analysis_date, (analysis_date - order_date)::INT AS age
FROM gold_fact_order
QUALIFY user_id IS NOT NULL
