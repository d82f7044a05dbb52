WITH $orders
SELECT *
FROM (SELECT customer_id, craftsman_id, count(*) AS count_craftsman_orders FROM orders GROUP BY ALL)
QUALIFY count_craftsman_orders = max(count_craftsman_orders) OVER (PARTITION BY customer_id)
