WITH waits AS (
    SELECT p.order_id, strftime(p.change_time, '%Y-%m-%d') AS placed_date,
        coalesce(code, 'OTHER') AS product_category_code,
        arg_min(epoch_us(c.change_time) - epoch_us(p.change_time), c.seq) FILTER (c.order_status = 'SHIPPED') AS ship,
        arg_min(epoch_us(c.change_time) - epoch_us(p.change_time), c.seq) FILTER (c.order_status = 'COMPLETED') AS done
    FROM placements p
    LEFT JOIN categories ON raw = p.product_category
    LEFT JOIN order_changes c ON c.order_id = p.order_id AND c.seq > p.seq AND c.op <> 'd'
    WHERE p.order_status = 'PENDING'
    GROUP BY ALL)
SELECT placed_date, product_category_code, count(*) AS placed_orders, count(ship) AS shipped_orders,
    count(done) AS completed_orders,
    list(ship ORDER BY ship NULLS LAST)[(count(ship) + 1) // 2] / 1e6 AS ship_p50_seconds,
    list(ship ORDER BY ship NULLS LAST)[(9 * count(ship) + 9) // 10] / 1e6 AS ship_p90_seconds,
    list(done ORDER BY done NULLS LAST)[(count(done) + 1) // 2] / 1e6 AS complete_p50_seconds
FROM waits GROUP BY placed_date, product_category_code
