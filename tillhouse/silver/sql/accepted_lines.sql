SELECT * FROM silver_order_items WHERE _quality_status = 'ACCEPTED'
