SELECT city_level, phone_carrier, count(DISTINCT user_id) AS user_count, count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_spend,
    (((sum(total_amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_order_value
FROM valid_sales WHERE order_date >= '2023-12-16' AND city_level IS NOT NULL
GROUP BY city_level, phone_carrier
