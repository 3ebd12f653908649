WITH required(entity, name) AS (VALUES
    ('order', 'order_id'), ('order', 'user_id'), ('order', 'product_name'), ('order', 'quantity'),
    ('order', 'unit_price'), ('order', 'total_amount'), ('user', 'user_id')),
sized(entity, name, size) AS (VALUES
    ('order', 'product_name', 200), ('order', 'product_category', 100), ('order', 'order_status', 20),
    ('user', 'username', 100), ('user', 'email', 200), ('user', 'phone', 20), ('user', 'city', 50))
SELECT entity || 's' AS topic, seq, name AS column_name, 'too_long' AS rule,
    length(if(name = 'product_name', trim(doc ->> name, ' '), doc ->> name))::INTEGER AS actual_length
FROM readable_objects JOIN sized USING (entity) WHERE origin = 'topic' AND actual_length > size
UNION ALL
SELECT entity || 's', seq, name, 'not_null', NULL
FROM readable_objects JOIN required USING (entity) WHERE origin = 'topic' AND (doc ->> name) IS NULL
