SELECT city_level, product_category_code, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue,
    (((sum(total_amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_order_value
FROM valid_sales WHERE order_date = '2024-01-15'
GROUP BY city_level, product_category_code
