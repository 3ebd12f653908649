SELECT v.seq, '{"user_id":' || v.user_id || '}' AS record_key, v.op = 'd' AS is_tombstone, v.user_id,
    live.* EXCLUDE (seq, op, change_time, user_id)
FROM user_versions v
LEFT JOIN user_versions live ON live.user_id = v.user_id AND live.seq = v.seq AND live.op <> 'd'
