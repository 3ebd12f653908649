SELECT metric_date, city_level, total_revenue, growth_rate, growth_level
FROM lake_growth WHERE metric_date >= '2024-01-08'
