SELECT make_date(order_year, order_month, 1) AS order_month, order_count, total_revenue
FROM monthly_sales_trends
ORDER BY 1
