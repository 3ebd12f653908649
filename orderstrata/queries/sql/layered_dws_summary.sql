SELECT stat_date, city_level, product_category_code, order_count, total_amount, rounded_mean AS avg_amount,
    unique_users, weekend_orders, stat_time
FROM summaries WHERE design = 'topic'
