SELECT order_id, user_id, product_name, product_category, quantity, unit_price, total_amount, order_status, order_time,
    updated_at, product_category_code, order_status_code, order_date, order_hour, is_weekend, daily_order_rank,
    category_order_rank, 'DWD' AS data_layer, run_clock AS process_time, 1 AS data_version
FROM ranked_orders
