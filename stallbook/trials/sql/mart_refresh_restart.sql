WITH $orders
SELECT customer_id, report_period, count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS customer_money,
       (SELECT count(*) + 1 FROM load_dates) AS log_rows
FROM dated_orders
GROUP BY customer_id, report_period
