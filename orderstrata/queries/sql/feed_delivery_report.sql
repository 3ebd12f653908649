WITH changes AS (
    SELECT feed, id, seq, op, change_time, arrival_time, count(*) AS deliveries
    FROM (
        SELECT 'orders' AS feed, order_id AS id, seq, op, change_time, arrival_time FROM order_changes
        UNION ALL SELECT 'users', user_id, seq, op, change_time, arrival_time FROM user_changes)
    GROUP BY ALL)
SELECT feed, date_trunc('hour', change_time) AS change_hour, sum(deliveries)::BIGINT AS delivered_rows,
    count(*) AS changes, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (is_overtaken) AS overtaken,
    avg(delay) / 1e6 AS avg_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, epoch_us(arrival_time) - epoch_us(change_time) AS delay,
        EXISTS (FROM changes l WHERE l.feed = c.feed AND l.id = c.id AND l.seq > c.seq
            AND l.arrival_time < c.arrival_time)
            AS is_overtaken
    FROM changes c)
GROUP BY ALL
