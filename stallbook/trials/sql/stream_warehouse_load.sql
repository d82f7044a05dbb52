-- A key that a dimension does not hold yet has a null id here, and so matches no stored fact.
WITH $staged,
winners AS (
    SELECT * EXCLUDE (order_id, craftsman_id, product_id, customer_id)
    FROM staged
    WHERE craftsman_name || craftsman_email || customer_name || customer_email IS NOT NULL
      AND product_name || product_description || product_price || order_created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY craftsman_name, craftsman_email, customer_name, customer_email,
                     product_name, product_description, product_price, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
    ) = 1
)
SELECT f.order_id AS previous_id, craftsman_name, craftsman_email, customer_name, customer_email,
       product_name, product_description, product_price, order_created_date, w.order_completion_date, w.order_status
FROM winners w
LEFT JOIN d_craftsman USING (craftsman_name, craftsman_email)
LEFT JOIN d_customer USING (customer_name, customer_email)
LEFT JOIN d_product USING (product_name, product_description, product_price)
LEFT JOIN f_order f USING (product_id, craftsman_id, customer_id, order_created_date)
