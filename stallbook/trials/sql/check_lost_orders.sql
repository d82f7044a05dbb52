SELECT order_id, customer_id, order_created_date, product_price,
       CASE WHEN NOT EXISTS (SELECT 1 FROM source_customers c WHERE c.customer_id = o.customer_id) THEN 'no_customer'
            WHEN craftsman_name IS NULL OR craftsman_email IS NULL THEN 'craftsman_key'
            WHEN customer_id NOT IN (
                SELECT customer_id FROM source_customers WHERE customer_name || customer_email IS NOT NULL
            ) THEN 'customer_key'
            WHEN product_name IS NULL OR product_description IS NULL OR product_price IS NULL THEN 'product_key'
       END AS reason
FROM craft_products_orders o
WHERE reason IS NOT NULL
