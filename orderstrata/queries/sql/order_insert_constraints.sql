SELECT write_id, order_id, CASE WHEN fault IS NOT NULL THEN fault
    WHEN order_id IN (SELECT order_id FROM source_orders)
        OR row_number() OVER (PARTITION BY order_id, fault ORDER BY write_id) > 1 THEN 'duplicate_key'
    ELSE 'accepted' END AS verdict
FROM (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable'
        WHEN order_id IS NULL OR user_id IS NULL OR product_name IS NULL OR unit_price IS NULL OR total_amount IS NULL
            OR ('quantity' IN given AND quantity IS NULL) THEN 'null_value'
        WHEN too_long THEN 'too_long' END AS fault
    FROM decoded_writes WHERE kind = 'insert')
