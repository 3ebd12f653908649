WITH steps AS (
    SELECT *, op || ':' || order_status AS step FROM order_versions WHERE seq > 0
    WINDOW w AS (PARTITION BY order_id ORDER BY seq)
    QUALIFY NOT (op = 'u' AND row_number() OVER w > 1 AND order_status IS NOT DISTINCT FROM lag(order_status) OVER w))
SELECT order_id, seq AS insert_seq, change_time AS placed_time, lead(change_time) OVER w AS shipped_time,
    lead(change_time, 2) OVER w AS completed_time
FROM steps
WINDOW w AS (PARTITION BY order_id ORDER BY seq)
QUALIFY step = 'c:PENDING' AND lead(step) OVER w = 'u:SHIPPED' AND lead(step, 2) OVER w = 'u:COMPLETED'
