SELECT seq, order_id, user_id, product_name, product_category, product_category_normalized, quantity, unit_price,
    total_amount, total_amount_yuan, order_status, order_status_desc, order_time, order_date, order_hour, updated_at,
    run_clock AS etl_time
FROM derived_orders
WHERE origin = 'topic' AND order_id IS NOT NULL AND user_id IS NOT NULL AND total_amount > 0
