SELECT *, change_time < TIMESTAMP '2023-12-16 12:00:00' AS is_baseline
FROM user_versions WHERE seq > 0
QUALIFY NOT is_baseline OR seq = max(seq) OVER (PARTITION BY user_id, is_baseline)
