-- The customer dimension after merging the rows in `staged`.
customer_versions AS (
    SELECT *, customer_name || customer_email IS NOT NULL
              AND count(*) OVER (PARTITION BY customer_name, customer_email) > 1 AS in_conflict,
           (SELECT coalesce(max(customer_id), 0) FROM (FROM d_customer UNION ALL BY NAME FROM f_order))
              + row_number() OVER () AS free_id
    FROM (SELECT customer_name, customer_email, customer_address, customer_birthday FROM staged GROUP BY ALL)
),
merged_customers AS MATERIALIZED (
    SELECT coalesce(t.customer_id, free_id) AS customer_id, t.customer_id AS previous_id,
           customer_name,
           if(s.stamp IS NULL, t.customer_address, s.customer_address) AS customer_address,
           if(s.stamp IS NULL, t.customer_birthday, s.customer_birthday) AS customer_birthday,
           customer_email,
           coalesce(s.stamp, t.load_dttm) AS load_dttm,
           CASE WHEN s.stamp IS NULL THEN 'kept' WHEN previous_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           t.customer_address IS DISTINCT FROM s.customer_address
               OR t.customer_birthday IS DISTINCT FROM s.customer_birthday AS differs
    FROM d_customer t
    FULL JOIN (SELECT *, TIMESTAMPTZ '2025-03-01 03:00:00+00' AS stamp FROM customer_versions WHERE NOT in_conflict) s
        USING (customer_name, customer_email)
)
