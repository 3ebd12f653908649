SELECT seq, user_id, username, email, email_domain, phone, phone_carrier, city, city_level, province, register_time,
    register_date, user_age_days, updated_at, run_clock AS dwd_insert_time
FROM derived_users WHERE origin = 'topic'
