WITH $merged_warehouse,
outcomes AS (
    SELECT 'd_craftsman' AS table_name, action, differs FROM merged_craftsmen
    UNION ALL SELECT 'd_customer', action, differs FROM merged_customers
    UNION ALL SELECT 'd_product', action, differs FROM merged_products
    UNION ALL SELECT 'f_order', action, differs FROM merged_facts
),
conflicts (table_name, conflict_keys) AS (
    SELECT 'd_craftsman', count(DISTINCT (craftsman_name, craftsman_email)) FROM craftsman_versions WHERE in_conflict
    UNION ALL
    SELECT 'd_customer', count(DISTINCT (customer_name, customer_email)) FROM customer_versions WHERE in_conflict
    UNION ALL
    SELECT 'd_product', count(DISTINCT (product_name, product_description, product_price))
    FROM product_versions WHERE in_conflict
    UNION ALL
    SELECT 'f_order', count(DISTINCT (product_id, craftsman_id, customer_id, order_created_date))
    FROM fact_versions WHERE in_conflict
)
SELECT table_name, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated' AND differs) AS changed,
       count(*) FILTER (action = 'updated' AND NOT differs) AS unchanged,
       count(*) FILTER (action = 'kept') AS kept, conflict_keys
FROM conflicts
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name, conflict_keys
