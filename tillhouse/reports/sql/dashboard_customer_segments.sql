SELECT customer_segment, customer_count, average_days_since_last_order, total_lifetime_revenue
FROM rfm_segment_summary
ORDER BY customer_count DESC, customer_segment
