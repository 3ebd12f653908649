WITH changes AS (
    SELECT *, op <> 'd' AND order_status IS NOT DISTINCT FROM 'PENDING' AS pending FROM order_versions WHERE seq > 0),
starts AS (SELECT * FROM changes
    QUALIFY pending AND NOT lag(pending, 1, false) OVER (PARTITION BY order_id ORDER BY seq))
SELECT s.order_id, s.seq AS start_seq, s.user_id, s.change_time AS pending_since,
    s.change_time + INTERVAL 48 HOUR AS due_time, arg_min(e.change_time, e.seq) AS ended_time
FROM starts s LEFT JOIN changes e ON e.order_id = s.order_id AND e.seq > s.seq AND NOT e.pending
GROUP BY ALL
HAVING coalesce(ended_time, TIMESTAMP '2024-01-15 12:00:00') > due_time
