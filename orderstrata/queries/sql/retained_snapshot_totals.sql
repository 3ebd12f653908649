SELECT snapshot_time, order_status_code, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT snapshot_time, order_status_code, total_amount
    FROM generate_series(TIMESTAMP '2024-01-14 13:00:00', TIMESTAMP '2024-01-15 12:00:00', INTERVAL 1 HOUR)
        t(snapshot_time)
    JOIN derived_orders ON origin = 'shop' AND (seq = 0 OR change_time <= snapshot_time)
    QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_time, order_id) AND op <> 'd' AND total_amount > 0)
GROUP BY ALL
