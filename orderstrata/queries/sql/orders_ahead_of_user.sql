SELECT order_id, user_id, arrival_time AS order_arrival_time, user_arrival_time,
    (epoch_us(user_arrival_time) - epoch_us(arrival_time)) / 1e6 AS wait_seconds
FROM placements
LEFT JOIN (SELECT user_id, min(arrival_time) AS user_arrival_time FROM user_changes WHERE op <> 'd' GROUP BY user_id)
    USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM source_users)
    AND (user_arrival_time IS NULL OR user_arrival_time > arrival_time)
