SELECT grain, strftime(date_trunc(grain, order_time), '%Y-%m-%d') AS period_start, city_level,
    count(*) AS order_count, count(DISTINCT user_id) AS unique_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM valid_sales)
WHERE order_time IS NOT NULL AND city_level IS NOT NULL
GROUP BY ALL
