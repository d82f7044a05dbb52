-- The product dimension after merging the rows in `staged`.
product_versions AS (
    SELECT *, product_name || product_description || product_price IS NOT NULL
              AND count(*) OVER (PARTITION BY product_name, product_description, product_price) > 1 AS in_conflict,
           (SELECT coalesce(max(product_id), 0) FROM (FROM d_product UNION ALL BY NAME FROM f_order))
              + row_number() OVER () AS free_id
    FROM (SELECT product_name, product_description, product_price, product_type FROM staged GROUP BY ALL)
),
merged_products AS MATERIALIZED (
    SELECT coalesce(t.product_id, free_id) AS product_id, t.product_id AS previous_id,
           product_name,
           product_description,
           if(s.stamp IS NULL, t.product_type, s.product_type) AS product_type,
           product_price,
           coalesce(s.stamp, t.load_dttm) AS load_dttm,
           CASE WHEN s.stamp IS NULL THEN 'kept' WHEN previous_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           t.product_type IS DISTINCT FROM s.product_type AS differs
    FROM d_product t
    FULL JOIN (SELECT *, TIMESTAMPTZ '2025-03-01 03:00:00+00' AS stamp FROM product_versions WHERE NOT in_conflict) s
        USING (product_name, product_description, product_price)
)
