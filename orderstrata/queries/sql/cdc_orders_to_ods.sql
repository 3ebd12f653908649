SELECT v.seq, '{"order_id":' || v.order_id || '}' AS record_key, v.op = 'd' AS is_tombstone, v.order_id,
    live.* EXCLUDE (seq, op, change_time, order_id)
FROM order_versions v
LEFT JOIN order_versions live ON live.order_id = v.order_id AND live.seq = v.seq AND live.op <> 'd'
