WITH expected AS (
    SELECT o.*, coalesce(username, 'Unknown User') AS username, coalesce(email, 'unknown@example.com') AS email,
        coalesce(phone, '00000000000') AS phone, coalesce(city, 'Unknown City') AS city, register_time
    FROM source_orders o LEFT JOIN source_users USING (user_id) WHERE total_amount > 0),
compared AS (
    SELECT order_id, e.total_amount AS expected_amount, s.total_amount AS served_amount,
        CASE WHEN s.order_id IS NULL THEN 'missing' WHEN e.order_id IS NULL THEN 'extra' ELSE 'stale' END AS problem,
        concat_ws(',',
            if(e.city IS DISTINCT FROM s.city, 'city', NULL),
            if(e.email IS DISTINCT FROM s.email, 'email', NULL),
            if(e.order_status IS DISTINCT FROM s.order_status, 'order_status', NULL),
            if(e.order_time IS DISTINCT FROM s.order_time, 'order_time', NULL),
            if(e.phone IS DISTINCT FROM s.phone, 'phone', NULL),
            if(e.product_category IS DISTINCT FROM s.product_category, 'product_category', NULL),
            if(trim(e.product_name, ' ') IS DISTINCT FROM s.product_name, 'product_name', NULL),
            if(e.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
            if(e.total_amount IS DISTINCT FROM s.total_amount, 'total_amount', NULL),
            if(e.unit_price IS DISTINCT FROM s.unit_price, 'unit_price', NULL),
            if(e.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
            if(e.register_time IS DISTINCT FROM s.user_register_time, 'user_register_time', NULL),
            if(e.username IS DISTINCT FROM s.username, 'username', NULL)) AS differences
    FROM expected e FULL JOIN serving_orders s USING (order_id))
SELECT order_id, problem, if(problem = 'stale', differences, NULL) AS differing_columns, expected_amount, served_amount
FROM compared WHERE differences <> ''
