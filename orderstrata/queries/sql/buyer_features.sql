SELECT order_id, user_id, change_time AS placed_time, count(*) OVER day AS orders_24h,
    coalesce(sum(total_amount) OVER day, 0)::DECIMAL(20, 2) AS spend_24h, count(*) OVER month AS orders_30d,
    coalesce(sum(total_amount) OVER month, 0)::DECIMAL(20, 2) AS spend_30d, max(change_time) OVER ever AS previous_time
FROM placements WHERE total_amount > 0
WINDOW
    day AS (PARTITION BY user_id ORDER BY epoch_us(change_time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
    month AS (PARTITION BY user_id ORDER BY epoch_us(change_time)
        RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING),
    ever AS (PARTITION BY user_id ORDER BY epoch_us(change_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
