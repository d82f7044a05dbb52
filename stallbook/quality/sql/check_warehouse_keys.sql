WITH key_groups (table_name, natural_key, copies) AS (
    SELECT 'd_craftsman', [craftsman_name, craftsman_email], count(*) FROM d_craftsman GROUP BY 2
    UNION ALL
    SELECT 'd_customer', [customer_name, customer_email], count(*) FROM d_customer GROUP BY 2
    UNION ALL
    SELECT 'd_product', [product_name, product_description, product_price::TEXT], count(*) FROM d_product GROUP BY 2
    UNION ALL
    SELECT 'f_order', [product_id::TEXT, craftsman_id::TEXT, customer_id::TEXT, order_created_date::TEXT], count(*)
    FROM f_order GROUP BY 2
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys, count(*) FILTER (complete AND copies > 1) AS repeated_keys,
       row_count - null_key_rows - distinct_keys AS surplus_rows,
       coalesce(max(copies) FILTER (complete), 0) AS largest_group
FROM (VALUES ('d_craftsman'), ('d_customer'), ('d_product'), ('f_order')) AS names (table_name)
LEFT JOIN (SELECT *, list_count(natural_key) = len(natural_key) AS complete FROM key_groups) USING (table_name)
GROUP BY table_name
