WITH $merged_warehouse
SELECT f.previous_id, f.action, customer_name, customer_email, customer_address,
       craftsman_name, craftsman_email, craftsman_address, product_name, product_type, product_price,
       order_created_date, order_completion_date, order_status, f.load_dttm
FROM merged_facts f
LEFT JOIN merged_customers USING (customer_id)
LEFT JOIN merged_craftsmen USING (craftsman_id)
LEFT JOIN merged_products USING (product_id)
