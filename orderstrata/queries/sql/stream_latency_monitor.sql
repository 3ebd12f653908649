SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS order_count,
    count(*) FILTER (latency_seconds < 5) AS excellent,
    count(*) FILTER (latency_seconds >= 5 AND latency_seconds < 10) AS good,
    count(*) FILTER (latency_seconds >= 10) AS slow, avg(measured) / 1e6 AS avg_latency_seconds
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, processed_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM latencies WHERE micros IS NOT NULL)
GROUP BY window_start
