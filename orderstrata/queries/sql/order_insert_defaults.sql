SELECT write_id, order_id, user_id, product_name, product_category, if('quantity' IN given, quantity, 1) AS quantity,
    unit_price, total_amount, if('order_status' IN given, order_status, 'PENDING') AS order_status,
    if('order_time' IN given, order_time, write_time) AS order_time,
    if('updated_at' IN given, updated_at, write_time) AS updated_at,
    (4 - len(list_intersect(given, ['quantity', 'order_status', 'order_time', 'updated_at'])))::INTEGER
        AS defaulted_fields
FROM decoded_writes WHERE kind = 'insert' AND readable
