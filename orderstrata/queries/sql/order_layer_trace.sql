SELECT order_id, count(seq) AS ods_records, count(*) FILTER (op = 'd') AS ods_tombstones,
    count(*) FILTER (op <> 'd' AND v.total_amount > 0) AS dwd_records, (dwd_records > 0)::BIGINT AS wide_rows,
    count(DISTINCT s.order_id) AS serving_rows,
    CASE WHEN ods_records = 0 THEN 'ODS' WHEN dwd_records = 0 THEN 'DWD' WHEN serving_rows = 0 THEN 'SERVING' END
        AS first_missing_layer
FROM order_versions v FULL JOIN serving_orders s USING (order_id)
GROUP BY order_id
