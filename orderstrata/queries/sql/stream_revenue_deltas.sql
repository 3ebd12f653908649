WITH changes AS (SELECT DISTINCT * FROM order_changes)
SELECT date_trunc('hour', change_time) AS change_hour, strftime(order_time, '%Y-%m-%d') AS order_date,
    count(*) FILTER (sign = 1) AS added_rows, count(*) FILTER (sign = -1) AS retracted_rows,
    sum(sign * total_amount)::DECIMAL(20, 2) AS revenue_delta
FROM (
    SELECT change_time, order_time, total_amount, if(op = 'd', -1, 1) AS sign FROM changes
    UNION ALL SELECT change_time, old_row.order_time, old_row.total_amount, -1 FROM changes WHERE op = 'u')
WHERE total_amount > 0
GROUP BY ALL
