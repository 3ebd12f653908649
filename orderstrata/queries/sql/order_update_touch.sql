WITH steps AS (
    SELECT *, 0 AS turn FROM source_orders
    UNION ALL BY NAME
    SELECT * REPLACE (write_time AS updated_at), row_number() OVER (ORDER BY write_id) AS turn
    FROM decoded_writes
    WHERE kind = 'update' AND readable AND NOT too_long AND order_id IN (SELECT order_id FROM source_orders)
        AND NOT ('user_id' IN given AND user_id IS NULL) AND NOT ('product_name' IN given AND product_name IS NULL)
        AND NOT ('quantity' IN given AND quantity IS NULL) AND NOT ('unit_price' IN given AND unit_price IS NULL)
        AND NOT ('total_amount' IN given AND total_amount IS NULL))
SELECT order_id,
    last(user_id ORDER BY turn) FILTER (turn = 0 OR 'user_id' IN given) AS user_id,
    last(product_name ORDER BY turn) FILTER (turn = 0 OR 'product_name' IN given) AS product_name,
    last(product_category ORDER BY turn) FILTER (turn = 0 OR 'product_category' IN given) AS product_category,
    last(quantity ORDER BY turn) FILTER (turn = 0 OR 'quantity' IN given) AS quantity,
    last(unit_price ORDER BY turn) FILTER (turn = 0 OR 'unit_price' IN given) AS unit_price,
    last(total_amount ORDER BY turn) FILTER (turn = 0 OR 'total_amount' IN given) AS total_amount,
    last(order_status ORDER BY turn) FILTER (turn = 0 OR 'order_status' IN given) AS order_status,
    last(order_time ORDER BY turn) FILTER (turn = 0 OR 'order_time' IN given) AS order_time,
    last(updated_at ORDER BY turn) AS updated_at, count(write_id) AS applied_writes
FROM steps GROUP BY order_id
