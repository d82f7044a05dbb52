SELECT order_id, 'unknown_customer' AS problem FROM f_order ANTI JOIN d_customer USING (customer_id)
UNION ALL
SELECT order_id, 'unknown_craftsman' FROM f_order ANTI JOIN d_craftsman USING (craftsman_id)
UNION ALL
SELECT order_id, 'unknown_product' FROM f_order ANTI JOIN d_product USING (product_id)
UNION ALL
SELECT order_id, 'no_created_date' FROM f_order WHERE order_created_date IS NULL
UNION ALL
SELECT order_id, 'unknown_status' FROM f_order
WHERE coalesce(order_status, '') NOT IN ('created', 'in progress', 'delivery', 'done')
UNION ALL
SELECT order_id, 'done_without_date' FROM f_order WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT order_id, 'date_without_done' FROM f_order
WHERE order_status IS DISTINCT FROM 'done' AND order_completion_date IS NOT NULL
UNION ALL
SELECT order_id, 'completed_before_created' FROM f_order WHERE order_completion_date < order_created_date
