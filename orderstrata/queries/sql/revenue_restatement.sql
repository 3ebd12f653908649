SELECT day::VARCHAR AS report_date, count(*) FILTER (is_closing) AS closing_orders,
    coalesce(sum(total_amount) FILTER (is_closing), 0)::DECIMAL(20, 2) AS closing_revenue,
    count(*) FILTER (NOT is_closing) AS current_orders,
    coalesce(sum(total_amount) FILTER (NOT is_closing), 0)::DECIMAL(20, 2) AS current_revenue,
    (current_revenue - closing_revenue)::DECIMAL(20, 2) AS revenue_change
FROM change_dates
LEFT JOIN (
    SELECT day, total_amount, true AS is_closing FROM closing_orders WHERE order_time::DATE = day
    UNION ALL SELECT order_time::DATE, total_amount, false FROM valid_orders) USING (day)
GROUP BY day
