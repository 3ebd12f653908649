WITH versions AS (
    SELECT v.seq, v.order_id, v.op, c.old_row,
        struct_pack(v.user_id, v.product_name, v.product_category, v.quantity, v.unit_price, v.total_amount,
            v.order_status, v.order_time, v.updated_at) AS image
    FROM order_versions v LEFT JOIN (SELECT DISTINCT seq, old_row FROM order_changes) c USING (seq))
SELECT seq, order_id, op,
    CASE WHEN lag(op, 1, 'd') OVER w = 'd' THEN if(op IN ('u', 'd'), 'missing_row', NULL)
        WHEN op = 'c' THEN 'insert_of_existing'
        WHEN op IN ('u', 'd') AND if(op = 'u', old_row, image) IS DISTINCT FROM lag(image) OVER w THEN 'image_mismatch'
    END AS problem,
    lag(seq) OVER w AS previous_seq
FROM versions
WINDOW w AS (PARTITION BY order_id ORDER BY seq)
QUALIFY problem IS NOT NULL
