WITH arrived_orders AS (
    SELECT order_id, user_id, 0::BIGINT AS seq, total_amount > 0 AS valid, TIMESTAMP '-infinity' AS arrival_time
    FROM source_orders
    UNION SELECT order_id, user_id, seq, op <> 'd' AND total_amount > 0, arrival_time FROM order_changes),
arrived_users AS (
    SELECT user_id, 0::BIGINT AS seq, TIMESTAMP '-infinity' AS arrival_time FROM source_users
    UNION SELECT user_id, seq, arrival_time FROM user_changes WHERE op <> 'd'),
stalls(stage, moment) AS (VALUES
    ('none', TIMESTAMP 'infinity'), ('join', TIMESTAMP '2024-01-14'), ('sink', TIMESTAMP '2024-01-13')),
shown AS (
    SELECT stage, order_id, seq, (
        SELECT max(u.seq) FROM arrived_users u WHERE u.user_id = o.user_id AND u.arrival_time < moment) AS user_seq
    FROM arrived_orders o JOIN stalls ON valid AND arrival_time < moment
    QUALIFY seq = max(seq) OVER (PARTITION BY stage, order_id)),
counted AS (
    SELECT order_id, count(*) AS ods_records, count(*) FILTER (valid) AS valid_records,
        count(*) FILTER (valid AND arrival_time < TIMESTAMP '2024-01-15') AS dwd_records
    FROM arrived_orders GROUP BY order_id)
SELECT c.*, w.seq AS wide_seq, w.user_seq AS wide_user_seq, s.seq AS served_seq, s.user_seq AS served_user_seq,
    CASE WHEN dwd_records < valid_records THEN 'DWD'
        WHEN w.seq IS DISTINCT FROM n.seq OR w.user_seq IS DISTINCT FROM n.user_seq THEN 'WIDE'
        WHEN s.seq IS DISTINCT FROM w.seq OR s.user_seq IS DISTINCT FROM w.user_seq THEN 'SERVING' END AS lagging_layer
FROM counted c
LEFT JOIN shown n ON n.order_id = c.order_id AND n.stage = 'none'
LEFT JOIN shown w ON w.order_id = c.order_id AND w.stage = 'join'
LEFT JOIN shown s ON s.order_id = c.order_id AND s.stage = 'sink'
