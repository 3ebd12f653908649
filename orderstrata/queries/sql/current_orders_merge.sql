SELECT * EXCLUDE (seq, op, change_time), seq AS last_seq
FROM order_versions
QUALIFY seq = max(seq) OVER (PARTITION BY order_id) AND op <> 'd'
