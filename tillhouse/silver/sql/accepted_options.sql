SELECT * FROM silver_order_item_options WHERE _quality_status = 'ACCEPTED'
