SELECT
    load_date,
    order_id,
    list_filter([
        CASE WHEN count(DISTINCT app_name) > 1 THEN 'app_name' END,
        CASE WHEN count(DISTINCT restaurant_id) > 1 THEN 'restaurant_id' END,
        CASE WHEN count(DISTINCT creation_time_utc) > 1 THEN 'creation_time_utc' END,
        CASE WHEN count(DISTINCT user_id) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT is_loyalty) > 1 THEN 'is_loyalty' END,
        CASE WHEN count(DISTINCT currency) > 1 THEN 'currency' END
    ], lambda name: name IS NOT NULL) AS conflicting_columns,
    bool_or(user_id IS NULL) AND bool_or(user_id IS NOT NULL) AS mixed_missing_user,
    count(*) AS line_count
FROM snapshot_lines
GROUP BY load_date, order_id
HAVING len(conflicting_columns) > 0 OR mixed_missing_user
