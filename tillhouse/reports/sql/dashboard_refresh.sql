SELECT
    panel,
    row_count,
    if(panel LIKE '%summary', NULL, coalesce(amount, 0))::DECIMAL(20, 2) AS revenue
FROM (
    SELECT 'overview', count(*), sum(total_revenue) FROM dashboard_overview
    UNION ALL SELECT 'location_summary', count(*), NULL FROM dashboard_overview
    UNION ALL SELECT 'customer_summary', count(*), NULL FROM dashboard_customer_summary
    UNION ALL SELECT 'monthly', count(*), sum(total_revenue) FROM monthly_sales_trends
    UNION ALL SELECT 'clv_tiers', count(*), sum(total_lifetime_revenue) FROM clv_tier_summary
    UNION ALL SELECT 'loyalty', count(*), sum(total_revenue) FROM dashboard_loyalty_share
    UNION ALL SELECT 'sales_channels', count(*), sum(total_revenue) FROM dashboard_sales_channels
    UNION ALL SELECT 'locations', count(*), sum(total_revenue) FROM dashboard_top_locations
    UNION ALL
    SELECT 'customer_segments', count(*), sum(total_lifetime_revenue) FROM rfm_segment_summary
    UNION ALL
    SELECT 'top_customers', count(*), sum(lifetime_revenue)
    FROM (SELECT * FROM top_customers_by_clv ORDER BY lifetime_revenue DESC LIMIT 10)
) AS panels (panel, row_count, amount)
