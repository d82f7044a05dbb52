WITH $orders, $high_water
SELECT customer_id, report_period, if(bool_or(is_old), 'restated', 'added') AS change,
       count(*) FILTER (is_old) AS old_count, count(*) AS new_count,
       (sum(product_price) FILTER (is_old))::DECIMAL(25, 2) AS old_money, sum(product_price)::DECIMAL(25, 2) AS new_money
FROM (SELECT *, load_dttm <= (SELECT mark FROM high_water) AS is_old FROM dated_orders)
GROUP BY customer_id, report_period
HAVING old_count <> new_count
