-- The ids are free, so order_id is left out.
WITH $staged, $merged_craftsmen, $merged_customers, $merged_products,
facts AS (
    SELECT DISTINCT * EXCLUDE (order_id, craftsman_id, product_id, customer_id)
    FROM staged
    SEMI JOIN (FROM craftsman_versions WHERE NOT in_conflict) USING (craftsman_name, craftsman_email)
    SEMI JOIN (FROM customer_versions WHERE NOT in_conflict) USING (customer_name, customer_email)
    SEMI JOIN (FROM product_versions WHERE NOT in_conflict) USING (product_name, product_description, product_price)
)
SELECT customer_name, customer_email, customer_address, craftsman_name, craftsman_email, craftsman_address,
       product_name, product_type, product_price, order_created_date, order_completion_date, order_status,
       TIMESTAMPTZ '2025-03-01 03:00:00+00' AS load_dttm
FROM facts
QUALIFY order_created_date IS NULL OR count(*) OVER (
    PARTITION BY craftsman_name, craftsman_email, customer_name, customer_email,
                 product_name, product_description, product_price, order_created_date
) = 1
