SELECT metric_date, count(*) FILTER (design = 'layered') AS layered_rows,
    count(*) FILTER (design = 'lake') AS lake_rows,
    layered_rows = lake_rows AS counts_match
FROM metrics WHERE design IN ('layered', 'lake') GROUP BY metric_date
