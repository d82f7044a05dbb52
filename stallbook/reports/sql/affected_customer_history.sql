WITH $orders, $high_water
SELECT order_id, customer_id, craftsman_id, product_type, product_price, order_status, report_period,
       diff_order_date, changed
FROM (SELECT *, changed_at > (SELECT mark FROM high_water) AS changed FROM orders)
QUALIFY bool_or(changed) OVER (PARTITION BY customer_id)
