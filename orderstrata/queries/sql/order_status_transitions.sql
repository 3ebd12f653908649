SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS distinct_orders,
    count(dwell) AS timed_transitions, avg(dwell) / 1e6 AS avg_dwell_seconds
FROM (
    SELECT op, order_id, old_row.order_status AS from_status, order_status AS to_status,
        epoch_us(change_time) - lag(epoch_us(change_time)) OVER (PARTITION BY order_id ORDER BY seq) AS dwell
    FROM (SELECT DISTINCT * FROM order_changes)
    WHERE op = 'c' OR (op = 'u' AND old_row IS NOT NULL AND old_row.order_status IS DISTINCT FROM order_status))
WHERE op = 'u'
GROUP BY ALL
