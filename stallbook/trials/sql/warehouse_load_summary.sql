WITH $merged_warehouse,
events AS (
    SELECT 'd_craftsman' AS table_name, if(in_conflict, 'quarantined', 'accepted') AS event FROM craftsman_versions
    UNION ALL SELECT 'd_customer', if(in_conflict, 'quarantined', 'accepted') FROM customer_versions
    UNION ALL SELECT 'd_product', if(in_conflict, 'quarantined', 'accepted') FROM product_versions
    UNION ALL SELECT 'f_order', if(in_conflict, 'quarantined', 'accepted') FROM fact_versions
    UNION ALL SELECT 'd_craftsman', action FROM merged_craftsmen
    UNION ALL SELECT 'd_customer', action FROM merged_customers
    UNION ALL SELECT 'd_product', action FROM merged_products
    UNION ALL SELECT 'f_order', action FROM merged_facts
)
SELECT table_name,
       count(*) FILTER (event = 'accepted') AS accepted, count(*) FILTER (event = 'quarantined') AS quarantined,
       count(*) FILTER (event = 'inserted') AS inserted, count(*) FILTER (event = 'updated') AS updated
FROM (VALUES ('d_craftsman'), ('d_customer'), ('d_product'), ('f_order')) names(table_name)
LEFT JOIN events USING (table_name)
GROUP BY table_name
