SELECT lake, if(lake = 'orders', order_id, user_id) AS row_id,
    CASE coalesce(data_layer, 'ODS') WHEN 'ODS' THEN 'ods' WHEN 'DWD' THEN 'dwd' END AS layer_view, seq AS version_seq,
    user_id, product_name, product_category, quantity, unit_price, total_amount, order_status, order_time, order_date,
    username, email, phone, city, register_time, updated_at, data_layer, process_time, data_version
FROM (
    SELECT 'orders' AS lake, * REPLACE ('DWD' AS data_layer, run_clock AS process_time, 1 AS data_version)
    FROM valid_orders
    UNION ALL BY NAME
    SELECT 'users' AS lake, *, 'DWD' AS data_layer, run_clock AS process_time, 1 AS data_version FROM current_users
    UNION ALL BY NAME
    SELECT 'orders' AS lake, * FROM early_lake_orders
    WHERE order_id NOT IN (SELECT order_id FROM order_versions WHERE total_amount > 0)
    UNION ALL BY NAME
    SELECT 'users' AS lake, * FROM early_lake_users WHERE user_id NOT IN (SELECT user_id FROM user_versions))
