SELECT order_date, city, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM latest_sales WHERE origin = 'shop' GROUP BY order_date, city
