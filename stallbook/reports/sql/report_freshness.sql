WITH $orders, $high_water
SELECT (SELECT mark_date FROM high_water) AS mark, count(*) AS changed_orders,
       count(DISTINCT customer_id) AS affected_customers, min(report_period) AS oldest_period,
       timezone('UTC', max(dimension_stamp))::DATE AS next_mark, max(changed_at) AS newest_change
FROM orders
WHERE changed_at > (SELECT mark FROM high_water)
