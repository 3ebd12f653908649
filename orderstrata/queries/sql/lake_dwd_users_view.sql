SELECT user_id, username, email, email_domain, phone, phone_carrier, city, city_level, province, register_time,
    register_date, user_age_days, updated_at, run_clock AS dwd_insert_time
FROM current_users
UNION ALL BY NAME
SELECT * EXCLUDE (data_layer, process_time, data_version), process_time AS dwd_insert_time
FROM early_lake_users WHERE data_layer = 'DWD' AND user_id NOT IN (SELECT user_id FROM current_users)
