SELECT seq, order_id, user_id, product_name, product_category, product_category_code, quantity, unit_price,
    total_amount, order_status, order_status_code, order_time, order_date, order_hour, is_weekend, updated_at,
    run_clock AS dwd_insert_time
FROM derived_orders WHERE origin = 'topic'
