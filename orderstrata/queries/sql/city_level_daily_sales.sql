SELECT order_date AS metric_date, city_level, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM valid_sales GROUP BY order_date, city_level
