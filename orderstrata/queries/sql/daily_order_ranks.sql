SELECT order_id, order_date, product_category, total_amount, daily_order_rank, category_order_rank FROM ranked_orders
