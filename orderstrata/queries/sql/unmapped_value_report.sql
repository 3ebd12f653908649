SELECT field_name, raw_value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share
FROM (
    SELECT 'product_category' AS field_name, product_category AS raw_value,
        product_category IN (SELECT raw FROM categories) AS known
    FROM current_orders
    UNION ALL SELECT 'order_status', order_status, order_status IN (SELECT raw FROM statuses) FROM current_orders
    UNION ALL SELECT 'city', city, city IN (SELECT raw FROM cities) FROM current_users
    UNION ALL SELECT 'phone_prefix', left(phone, 3), left(phone, 3) IN (SELECT raw FROM carriers) FROM current_users)
GROUP BY field_name, raw_value, known
QUALIFY known IS NOT TRUE
