SELECT topic, record_key, seq, append_time, record_value
FROM (SELECT 'orders' AS topic, * FROM order_topic UNION SELECT 'users', * FROM user_topic)
WHERE record_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY topic, record_key) AND record_value IS NOT NULL
