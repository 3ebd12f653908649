SELECT *, change_time < TIMESTAMP '2024-01-08 12:00:00' AS is_baseline
FROM order_versions WHERE seq > 0
QUALIFY NOT is_baseline OR seq = max(seq) OVER (PARTITION BY order_id, is_baseline)
