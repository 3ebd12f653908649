SELECT order_date, sum(total_amount)::DECIMAL(20, 2) AS daily_revenue, count(*) AS daily_orders
FROM valid_orders WHERE order_date = '2024-01-15' GROUP BY order_date
