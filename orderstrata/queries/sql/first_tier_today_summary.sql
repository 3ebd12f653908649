SELECT stat_date, city_level, product_category_code, order_count, total_amount, exact_mean AS avg_amount,
    unique_users, weekend_orders
FROM summaries WHERE design = 'lake' AND stat_date = '2024-01-15' AND city_level = '一线'
