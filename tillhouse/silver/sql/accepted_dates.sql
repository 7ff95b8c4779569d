SELECT * FROM silver_date_dim WHERE _quality_status = 'ACCEPTED'
