SELECT (row_number() OVER (ORDER BY s.processed_time DESC NULLS FIRST, order_id))::INTEGER AS position, order_id,
    username, city, product_name, total_amount, order_status,
    strftime(s.processed_time, '%Y-%m-%d %H:%M:%S') AS processed_time
FROM serving_orders s
QUALIFY position <= 3
