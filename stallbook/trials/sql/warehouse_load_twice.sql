WITH $merged_warehouse,
merged AS (
    SELECT 'd_craftsman' AS table_name, action, differs, craftsman_name || craftsman_email IS NULL AS null_key
    FROM merged_craftsmen
    UNION ALL
    SELECT 'd_customer', action, differs, customer_name || customer_email IS NULL FROM merged_customers
    UNION ALL
    SELECT 'd_product', action, differs, product_name || product_description || product_price IS NULL FROM merged_products
    UNION ALL
    SELECT 'f_order', action, differs, order_created_date IS NULL FROM merged_facts
),
first_night AS (
    SELECT table_name, count(action) AS row_count,
           count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'inserted' AND null_key) AS null_key_inserted,
           count(*) FILTER (action = 'updated' AND differs) AS changed,
           count(*) FILTER (action = 'updated' AND NOT differs) AS restamped
    FROM (VALUES ('d_craftsman'), ('d_customer'), ('d_product'), ('f_order')) AS names(table_name)
    LEFT JOIN merged USING (table_name)
    GROUP BY table_name
)
SELECT 1 AS night, * FROM first_night
UNION ALL
SELECT 2, table_name, row_count + null_key_inserted, null_key_inserted, null_key_inserted, 0,
       inserted - null_key_inserted + changed + restamped
FROM first_night
