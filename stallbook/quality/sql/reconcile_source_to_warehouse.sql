WITH $staged, $orders,
pairs AS (
    SELECT s.order_id, o.order_id AS fact_id,
           s.order_status IS NOT DISTINCT FROM o.order_status
               AND s.order_completion_date IS NOT DISTINCT FROM o.order_completion_date AS agrees
    FROM staged s
    JOIN orders o USING (
        craftsman_name, craftsman_email, customer_name, customer_email,
        product_name, product_description, product_price, order_created_date
    )
)
SELECT order_id, count(DISTINCT fact_id) AS matched_facts,
       CASE WHEN count(fact_id) = 0 THEN 'missing' WHEN bool_or(agrees) THEN 'current' ELSE 'differs' END AS verdict
FROM craft_products_orders
LEFT JOIN pairs USING (order_id)
GROUP BY order_id
