SELECT * EXCLUDE (data_layer, process_time, data_version)
FROM early_lake_orders
WHERE coalesce(data_layer, 'ODS') = 'ODS' AND order_id NOT IN (SELECT order_id FROM valid_orders)
