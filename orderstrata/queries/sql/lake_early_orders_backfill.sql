WITH promoted AS (
    SELECT order_id, user_id, product_name, product_category, quantity, unit_price, total_amount, order_status,
        order_time, updated_at, product_category_code, order_status_code, order_date, order_hour, is_weekend,
        'DWD' AS data_layer, run_clock AS process_time, 1 AS data_version
    FROM derived_orders d
    WHERE origin = 'early' AND coalesce(d.data_layer, 'ODS') = 'ODS' AND user_id IS NOT NULL AND total_amount > 0)
SELECT * FROM promoted
UNION ALL BY NAME
SELECT * FROM early_lake_orders ANTI JOIN promoted USING (order_id)
