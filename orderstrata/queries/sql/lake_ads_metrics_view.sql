SELECT metric_date, city_level, total_orders, total_revenue, exact_mean AS avg_order_value, top_category,
    weekend_ratio, growth_rate, user_penetration, create_time
FROM lake_growth
