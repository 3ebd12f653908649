SELECT * EXCLUDE (seq) FROM served_rows WHERE seq > 0
UNION ALL BY NAME
SELECT * FROM serving_orders WHERE order_id NOT IN (SELECT order_id FROM served_rows WHERE seq > 0)
