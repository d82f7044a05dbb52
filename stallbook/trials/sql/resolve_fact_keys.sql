WITH $staged
SELECT order_id AS source_order_id, p.product_id, m.craftsman_id, c.customer_id,
       order_created_date, order_completion_date, order_status
FROM staged
JOIN d_product p USING (product_name, product_description, product_price)
JOIN d_craftsman m USING (craftsman_name, craftsman_email)
JOIN d_customer c USING (customer_name, customer_email)
