SELECT metric_date, city_level, total_orders, total_revenue, previous_date, growth_rate, growth_level
FROM lake_growth WHERE metric_date IS NOT NULL
