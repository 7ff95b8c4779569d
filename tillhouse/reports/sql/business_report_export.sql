SELECT query_name, 'SUCCEEDED' AS status, row_count, column_count
FROM (
    SELECT 'clv_tier_summary', count(*), 6 FROM clv_tier_summary
    UNION ALL SELECT 'top_customers_by_clv', count(*), 10 FROM top_customers_by_clv
    UNION ALL SELECT 'top_customer_clv_evolution', count(*), 6 FROM top_customer_clv_evolution
    UNION ALL SELECT 'rfm_segment_summary', count(*), 10 FROM rfm_segment_summary
    UNION ALL SELECT 'monthly_sales_trends', count(*), 9 FROM monthly_sales_trends
    UNION ALL SELECT 'loyalty_performance', count(*), 9 FROM loyalty_performance
    UNION ALL SELECT 'location_performance', count(*), 9 FROM location_performance
    UNION ALL SELECT 'discount_data_availability', count(*), 8 FROM discount_data_availability
) AS sizes (query_name, row_count, column_count)
