SELECT order_id, if(refused_columns IS NULL, 'served', 'refused') AS outcome, refused_columns, user_id, username, email,
    phone, city, product_name, product_category, quantity, unit_price, total_amount, order_status, order_time,
    user_register_time, join_time AS processed_time, join_time AS updated_at
FROM (
    SELECT *, nullif(concat_ws(',',
        if(length(city) > 50, 'city', NULL), if(length(email) > 200, 'email', NULL),
        if(length(order_status) > 20, 'order_status', NULL), if(length(phone) > 20, 'phone', NULL),
        if(length(product_category) > 100, 'product_category', NULL),
        if(product_name IS NULL OR length(product_name) > 200, 'product_name', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(unit_price IS NULL, 'unit_price', NULL),
        if(length(username) > 100, 'username', NULL)), '') AS refused_columns
    FROM wide_orders WHERE origin = 'topic' AND reading = 'replayed')
