SELECT order_id, order_status, latency_seconds, strftime(order_time, '%H:%M:%S') AS source_time,
    strftime(processed_time, '%H:%M:%S') AS result_time,
    CASE WHEN graded < 5 THEN '优秀' WHEN graded < 10 THEN '良好' WHEN graded >= 10 THEN '需要优化' END AS grade
FROM (SELECT *, coalesce(latency_seconds, (SELECT avg_latency_seconds FROM latency_summary)) AS graded FROM latencies)
