SELECT cohort_month, order_month, cohort_users, active_users, order_count, revenue,
    ((20000 * active_users + cohort_users) // (2 * cohort_users) * 0.0001)::DECIMAL(5, 4) AS penetration
FROM (
    SELECT strftime(register_time, '%Y-%m') AS cohort_month, strftime(order_time, '%Y-%m') AS order_month,
        count(DISTINCT user_id) AS active_users, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM valid_sales WHERE order_time IS NOT NULL GROUP BY ALL)
JOIN (SELECT strftime(register_time, '%Y-%m') AS cohort_month, count(*) AS cohort_users FROM current_users GROUP BY ALL)
    USING (cohort_month)
