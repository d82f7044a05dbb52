WITH $orders
SELECT *
FROM (SELECT customer_id, product_type, count(*) AS count_product FROM orders GROUP BY ALL)
QUALIFY count_product = max(count_product) OVER (PARTITION BY customer_id)
