SELECT order_id, user_id, product_name, product_category, product_category_code, quantity, unit_price, total_amount,
    order_status, order_status_code, order_time, order_date, order_hour, is_weekend, updated_at,
    run_clock AS dwd_insert_time
FROM valid_orders
UNION ALL BY NAME
SELECT * EXCLUDE (data_layer, process_time, data_version), process_time AS dwd_insert_time
FROM early_lake_orders WHERE data_layer = 'DWD' AND order_id NOT IN (SELECT order_id FROM valid_orders)
