WITH $merged_warehouse,
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM craft_products_orders),
outcomes AS (
    SELECT row_no, bool_and(v.in_conflict) AS all_refused
    FROM numbered o
    JOIN source_customers s USING (customer_id)
    JOIN merged_craftsmen m USING (craftsman_name, craftsman_email)
    JOIN merged_customers c USING (customer_name, customer_email)
    JOIN merged_products p USING (product_name, product_description, product_price)
    JOIN fact_versions v ON v.product_id = p.product_id AND v.craftsman_id = m.craftsman_id
        AND v.customer_id = c.customer_id AND v.order_created_date IS NOT DISTINCT FROM o.order_created_date
    GROUP BY row_no
)
SELECT order_id AS source_order_id, craftsman_id AS source_craftsman_id, product_id AS source_product_id,
       o.customer_id AS source_customer_id, order_created_date, order_completion_date, order_status,
       CASE WHEN NOT EXISTS (SELECT 1 FROM source_customers s WHERE s.customer_id = o.customer_id) THEN 'no_customer'
            WHEN craftsman_name || craftsman_email IS NULL THEN 'craftsman_key'
            WHEN o.customer_id NOT IN (
                SELECT customer_id FROM source_customers WHERE customer_name || customer_email IS NOT NULL
            ) THEN 'customer_key'
            WHEN product_name || product_description || product_price IS NULL THEN 'product_key'
            WHEN all_refused THEN 'quarantined_fact'
            ELSE 'quarantined_key'
       END AS reason
FROM numbered o LEFT JOIN outcomes USING (row_no)
WHERE coalesce(all_refused, true)
