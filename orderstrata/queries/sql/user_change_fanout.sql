WITH changes AS (SELECT seq, user_id, op, change_time FROM user_versions WHERE seq > 0),
affected AS (
    SELECT c.seq, v.total_amount
    FROM changes c JOIN order_versions v ON v.user_id = c.user_id AND (v.seq = 0 OR v.change_time <= c.change_time)
    WHERE v.op <> 'd' AND v.total_amount > 0 AND NOT EXISTS (
        FROM order_changes l WHERE l.order_id = v.order_id AND l.seq > v.seq AND l.change_time <= c.change_time))
SELECT changes.*, count(total_amount) AS affected_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS affected_amount
FROM changes LEFT JOIN affected USING (seq)
GROUP BY ALL
