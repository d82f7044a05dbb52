WITH $orders, $high_water
SELECT customer_id, report_period, count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS customer_money,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       report_period BETWEEN '2024-09' AND '2024-11' AS rebuilt
FROM dated_orders
WHERE rebuilt OR load_dttm <= (SELECT mark FROM high_water)
GROUP BY customer_id, report_period
