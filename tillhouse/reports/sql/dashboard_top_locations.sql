SELECT
    restaurant_id,
    if(length(restaurant_id) <= 18, restaurant_id, restaurant_id[:8] || '…' || restaurant_id[-5:])
        AS location_label,
    * EXCLUDE (restaurant_id, revenue_rank, loyalty_order_count)
FROM location_performance
ORDER BY total_revenue DESC, restaurant_id
LIMIT 15
