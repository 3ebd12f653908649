SELECT order_date, product_category, category_order_rank, order_id, user_id, total_amount
FROM ranked_orders WHERE category_order_rank <= 10
