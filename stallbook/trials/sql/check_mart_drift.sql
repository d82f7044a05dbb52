WITH $orders, $high_water
SELECT customer_id, report_period,
       if(bool_or(reported), 'differs', 'missing') AS drift,
       nullif(count(*) FILTER (reported), 0) AS stored_count_order, count(*) AS actual_count_order,
       if(bool_or(reported), count(*) FILTER (reported AND order_status = 'done'), NULL) AS stored_count_order_done,
       count(*) FILTER (order_status = 'done') AS actual_count_order_done,
       (sum(product_price) FILTER (reported))::DECIMAL(25, 2) AS stored_customer_money,
       sum(product_price)::DECIMAL(25, 2) AS actual_customer_money
FROM (SELECT *, load_dttm <= (SELECT mark FROM high_water) AS reported FROM dated_orders)
GROUP BY customer_id, report_period
HAVING NOT bool_and(reported)
