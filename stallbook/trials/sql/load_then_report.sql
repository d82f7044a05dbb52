WITH $merged_warehouse
SELECT customer_name, customer_email, customer_address, strftime(order_created_date, '%Y-%m') AS report_period,
       sum(product_price)::DECIMAL(25, 2) AS customer_money, round(sum(product_price) * 0.1)::BIGINT AS platform_money,
       count(*) AS count_order, count(*) FILTER (order_status = 'done') AS count_order_done
FROM merged_facts
JOIN merged_customers USING (customer_id)
JOIN merged_craftsmen USING (craftsman_id)
JOIN merged_products USING (product_id)
WHERE order_created_date IS NOT NULL
GROUP BY customer_id, customer_name, customer_email, customer_address, report_period
