WITH expected AS (
    SELECT order_id, user_id, coalesce(username, 'Unknown User') AS username,
        coalesce(email, 'unknown@example.com') AS email, coalesce(phone, '00000000000') AS phone,
        coalesce(city, 'Unknown City') AS city, trim(product_name, ' ') AS product_name, product_category, quantity,
        unit_price, total_amount, order_status, order_time, register_time AS user_register_time
    FROM source_orders LEFT JOIN source_users USING (user_id) WHERE total_amount > 0),
already_right AS (FROM expected INTERSECT SELECT * EXCLUDE (processed_time, updated_at) FROM serving_orders)
SELECT * FROM serving_orders SEMI JOIN already_right USING (order_id)
UNION ALL
SELECT *, TIMESTAMP '2024-01-15 12:00:00', TIMESTAMP '2024-01-15 12:00:00'
FROM expected ANTI JOIN already_right USING (order_id)
