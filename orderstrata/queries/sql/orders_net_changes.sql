WITH states AS (
    SELECT *, (user_id, product_name, product_category, quantity, unit_price, total_amount, order_status, order_time)
        AS content
    FROM (VALUES ('old', TIMESTAMP '2024-01-08 12:00:00'), ('new', TIMESTAMP '2024-01-15 12:00:00')) t(side, moment)
    JOIN order_versions ON seq = 0 OR change_time <= moment
    QUALIFY seq = max(seq) OVER (PARTITION BY side, order_id) AND op <> 'd')
SELECT order_id,
    CASE WHEN a.seq IS NULL THEN 'inserted' WHEN b.seq IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    a.order_status AS old_status, b.order_status AS new_status,
    a.total_amount AS old_amount, b.total_amount AS new_amount
FROM (FROM states WHERE side = 'old') a FULL JOIN (FROM states WHERE side = 'new') b USING (order_id)
WHERE a.content IS DISTINCT FROM b.content
