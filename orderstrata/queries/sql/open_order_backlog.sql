SELECT day::VARCHAR AS backlog_date, order_status, count(order_id) AS open_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS open_amount
FROM (SELECT day, unnest(['PENDING', 'SHIPPED']) AS order_status FROM change_dates)
LEFT JOIN closing_orders USING (day, order_status)
GROUP BY ALL
