SELECT order_id, if(last.op = 'd', 'deleted', 'invalidated') AS cause, served.seq AS served_seq,
    served.order_status AS served_status, served.total_amount AS served_amount, last.seq AS last_seq,
    last.change_time AS last_change_time
FROM served_rows served
JOIN (SELECT * FROM order_versions QUALIFY seq = max(seq) OVER (PARTITION BY order_id)) last USING (order_id)
WHERE served.seq <> last.seq
