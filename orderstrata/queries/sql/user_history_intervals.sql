WITH events AS (
    SELECT * FROM user_versions
    WINDOW w AS (PARTITION BY user_id ORDER BY seq)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd'
        OR (username, email, phone, city) IS DISTINCT FROM lag((username, email, phone, city)) OVER w)
SELECT user_id, seq, username, email, phone, city, change_time AS valid_from,
    lead(change_time) OVER (PARTITION BY user_id ORDER BY seq) AS valid_to, valid_to IS NULL AS is_current
FROM events
QUALIFY op <> 'd'
