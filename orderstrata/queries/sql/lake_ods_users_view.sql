SELECT * EXCLUDE (data_layer, process_time, data_version)
FROM early_lake_users
WHERE coalesce(data_layer, 'ODS') = 'ODS' AND user_id NOT IN (SELECT user_id FROM current_users)
