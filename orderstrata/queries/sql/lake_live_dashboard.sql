WITH delivery_days AS (
    SELECT arrival_time::DATE AS day FROM order_changes UNION SELECT arrival_time::DATE FROM user_changes),
orders_then AS (
    SELECT day, user_id, total_amount, order_time::DATE AS placed
    FROM delivery_days JOIN (SELECT 0 AS seq, 'r' AS op, * FROM source_orders UNION BY NAME FROM order_changes)
        ON coalesce(arrival_time::DATE, DATE '-infinity') <= day
    QUALIFY seq = max(seq) OVER (PARTITION BY day, order_id) AND op <> 'd' AND total_amount > 0),
users_then AS (
    SELECT day, user_id, coalesce(level, '其他') AS city_level
    FROM delivery_days JOIN (SELECT 0 AS seq, 'r' AS op, * FROM source_users UNION BY NAME FROM user_changes)
        ON coalesce(arrival_time::DATE, DATE '-infinity') <= day
    LEFT JOIN cities ON raw = city
    QUALIFY seq = max(seq) OVER (PARTITION BY day, user_id) AND op <> 'd'),
sales_then AS (
    SELECT *, max(placed) FILTER (placed < day) OVER (PARTITION BY day, city_level) AS previous
    FROM orders_then LEFT JOIN users_then USING (day, user_id)),
totals AS (
    SELECT day, city_level, count(*) FILTER (placed = day) AS order_count,
        sum(total_amount) FILTER (placed = day) AS revenue,
        (100 * sum(total_amount) FILTER (placed = previous AND city_level IS NOT NULL))::HUGEINT AS base,
        (100 * revenue)::HUGEINT - base AS gain, count(DISTINCT user_id) FILTER (placed >= day - 30) AS buyers,
        sum(total_amount) FILTER (placed >= day - 30 AND city_level IS NOT NULL) AS spend
    FROM sales_then GROUP BY day, city_level)
SELECT strftime(day, '%Y-%m-%d') AS report_date, city_level, order_count, revenue::DECIMAL(20, 2) AS revenue,
    (sign(gain) * ((20000 * abs(gain) + base) // (2 * base)) * 0.0001)::DECIMAL(18, 4) AS growth_rate,
    if(city_level IS NULL, NULL, buyers) AS user_count, spend::DECIMAL(20, 2) AS total_spend
FROM totals WHERE order_count > 0
