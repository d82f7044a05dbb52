WITH $orders, $high_water
SELECT order_id, customer_id, report_period, load_dttm > mark AS fact_changed,
       craftsman_stamp > mark AS craftsman_changed, customer_stamp > mark AS customer_changed,
       product_stamp > mark AS product_changed, changed_at
FROM orders
JOIN high_water ON changed_at > mark
