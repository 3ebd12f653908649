SELECT o.order_id, o.user_id, o.order_time, o.total_amount, if(v.op <> 'd', v.city, NULL) AS city_then,
    coalesce(if(v.op <> 'd', v.tier, NULL), '未知') AS tier_then,
    u.city AS city_now, coalesce(u.tier, '未知') AS tier_now
FROM valid_orders o
LEFT JOIN current_users u ON u.user_id = o.user_id
LEFT JOIN derived_users v ON v.origin = 'shop' AND v.user_id = o.user_id
    AND coalesce(v.change_time, o.order_time) <= o.order_time
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.seq DESC) = 1
