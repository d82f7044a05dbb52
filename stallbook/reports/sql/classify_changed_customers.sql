WITH $orders, $high_water
SELECT customer_id, count(*) FILTER (changed_at > mark) AS changed_orders, bool_and(load_dttm > mark) AS is_new,
       count(DISTINCT report_period) - count(DISTINCT report_period) FILTER (load_dttm <= mark) AS new_months
FROM (SELECT *, (SELECT mark FROM high_water) AS mark FROM orders)
GROUP BY customer_id
HAVING changed_orders > 0
