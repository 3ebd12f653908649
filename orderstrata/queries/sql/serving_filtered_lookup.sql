SELECT lookup, order_id, user_id, username, city, product_name, product_category, total_amount, order_status, order_time
FROM (SELECT *, unnest(['order', 'user', 'status', 'category', 'time', 'city']) AS lookup FROM serving_orders)
WHERE CASE lookup
    WHEN 'order' THEN order_id = (SELECT max(order_id) FROM serving_orders)
    WHEN 'user' THEN user_id = (SELECT min(user_id) FROM serving_orders)
    WHEN 'status' THEN order_status = 'SHIPPED'
    WHEN 'category' THEN product_category = '办公用品'
    WHEN 'time' THEN order_time::DATE = DATE '2023-11-11'
    WHEN 'city' THEN city = '杭州' END
