SELECT stat_date, city_level, product_category_code, order_count, total_amount, rounded_mean AS avg_amount,
    unique_users, weekend_orders
FROM summaries WHERE design = 'layered'
