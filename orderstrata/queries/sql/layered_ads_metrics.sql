SELECT metric_date, city_level, total_orders, total_revenue, rounded_mean AS avg_order_value, top_category,
    weekend_ratio, 0::DECIMAL(5, 4) AS growth_rate, user_penetration, create_time
FROM metrics WHERE design = 'topic'
