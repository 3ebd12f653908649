SELECT * EXCLUDE (seq, op, change_time), seq AS version_seq
FROM order_versions WHERE seq = 0 OR change_time <= TIMESTAMP '2024-01-01'
QUALIFY seq = max(seq) OVER (PARTITION BY order_id) AND op <> 'd'
