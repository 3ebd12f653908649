SELECT a.metric_date, a.city_level, a.total_orders AS layered_orders, b.total_orders AS lake_orders,
    a.total_revenue AS layered_revenue, b.total_revenue AS lake_revenue, a.top_category AS layered_top_category,
    b.top_category AS lake_top_category,
    CASE WHEN b.design IS NULL THEN 'layered_only'
        WHEN (a.total_orders, a.total_revenue, a.top_category) = (b.total_orders, b.total_revenue, b.top_category)
        THEN 'equal' ELSE 'different' END AS verdict
FROM metrics a
LEFT JOIN metrics b ON b.design = 'lake' AND a.metric_date IS NOT DISTINCT FROM b.metric_date
    AND a.city_level = b.city_level
WHERE a.design = 'layered'
