SELECT feed, changed_columns, count(DISTINCT seq) AS updates, count(DISTINCT id) AS distinct_ids
FROM (
    SELECT 'orders' AS feed, seq, order_id AS id, concat_ws(',',
        if(old_row.order_status IS DISTINCT FROM order_status, 'order_status', NULL),
        if(old_row.order_time IS DISTINCT FROM order_time, 'order_time', NULL),
        if(old_row.product_category IS DISTINCT FROM product_category, 'product_category', NULL),
        if(old_row.product_name IS DISTINCT FROM product_name, 'product_name', NULL),
        if(old_row.quantity IS DISTINCT FROM quantity, 'quantity', NULL),
        if(old_row.total_amount IS DISTINCT FROM total_amount, 'total_amount', NULL),
        if(old_row.unit_price IS DISTINCT FROM unit_price, 'unit_price', NULL),
        if(old_row.user_id IS DISTINCT FROM user_id, 'user_id', NULL)) AS changed_columns
    FROM order_changes WHERE op = 'u' AND old_row IS NOT NULL
    UNION ALL
    SELECT 'users', seq, user_id, concat_ws(',',
        if(old_row.city IS DISTINCT FROM city, 'city', NULL),
        if(old_row.email IS DISTINCT FROM email, 'email', NULL),
        if(old_row.phone IS DISTINCT FROM phone, 'phone', NULL),
        if(old_row.register_time IS DISTINCT FROM register_time, 'register_time', NULL),
        if(old_row.username IS DISTINCT FROM username, 'username', NULL))
    FROM user_changes WHERE op = 'u' AND old_row IS NOT NULL)
GROUP BY ALL
