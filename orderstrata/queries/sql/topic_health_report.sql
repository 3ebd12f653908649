SELECT t.entity || 's' AS topic, shard, strftime(append_time, '%Y-%m-%d') AS append_date, count(*) AS delivered_rows,
    count(DISTINCT t.seq) AS records, count(DISTINCT t.seq) FILTER (record_value IS NULL) AS tombstones,
    count(DISTINCT r.seq) AS readable, records - tombstones - readable AS unreadable,
    count(DISTINCT t.seq) FILTER (record_key IS NULL) AS keyless, min(t.seq) AS first_seq, max(t.seq) AS last_seq
FROM (SELECT 'order' AS entity, * FROM order_topic UNION ALL SELECT 'user', * FROM user_topic) t
LEFT JOIN readable_objects r ON r.origin = 'topic' AND r.entity = t.entity AND r.seq = t.seq
GROUP BY 1, 2, 3
