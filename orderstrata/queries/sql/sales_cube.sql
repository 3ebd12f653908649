SELECT grouping(order_date, province, product_category_code)::INTEGER AS rolled_up, order_date, province,
    product_category_code, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT user_id) AS unique_users
FROM valid_sales
GROUP BY CUBE (order_date, province, product_category_code) HAVING count(*) > 0
