SELECT user_id, username, email, phone, city, register_time, updated_at, email_domain, phone_carrier, city_level,
    province, register_date, user_age_days, 'DWD' AS data_layer, run_clock AS process_time, 1 AS data_version
FROM current_users
