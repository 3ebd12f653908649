SELECT *, CASE WHEN avg_latency_seconds < 5 THEN '优秀' WHEN avg_latency_seconds < 10 THEN '良好'
    WHEN avg_latency_seconds >= 10 THEN '需要优化' END AS grade
FROM latency_summary
