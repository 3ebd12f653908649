SELECT report_date, city_level, phone_carrier, count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_spend, count(DISTINCT user_id) AS user_count
FROM (SELECT DISTINCT order_date AS report_date, city_level, phone_carrier FROM valid_sales)
JOIN valid_sales USING (city_level, phone_carrier)
WHERE report_date::DATE - order_date::DATE BETWEEN 0 AND 30
GROUP BY ALL
