SELECT row_number() OVER (ORDER BY order_id) AS position, order_id, user_id, product_name, order_status, order_time
FROM source_orders
