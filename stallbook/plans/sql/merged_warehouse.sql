-- All four tables after a load.
$staged,
$merged_craftsmen,
$merged_customers,
$merged_products,
fact_versions AS (
    SELECT *, order_created_date IS NOT NULL
              AND count(*) OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date) > 1 AS in_conflict
    FROM (
        SELECT DISTINCT p.product_id, m.craftsman_id, c.customer_id, COLUMNS('^order_(created|completion|status)')
        FROM staged
        JOIN merged_craftsmen m USING (craftsman_name, craftsman_email)
        JOIN merged_customers c USING (customer_name, customer_email)
        JOIN merged_products p USING (product_name, product_description, product_price)
    )
),
merged_facts AS (
    SELECT t.order_id AS previous_id, product_id, craftsman_id, customer_id, order_created_date,
           if(s.stamp IS NULL, t.order_completion_date, s.order_completion_date) AS order_completion_date,
           if(s.stamp IS NULL, t.order_status, s.order_status) AS order_status,
           coalesce(s.stamp, t.load_dttm) AS load_dttm,
           CASE WHEN s.stamp IS NULL THEN 'kept' WHEN t.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           t.order_completion_date IS DISTINCT FROM s.order_completion_date
               OR t.order_status IS DISTINCT FROM s.order_status AS differs
    FROM f_order t
    FULL JOIN (SELECT *, TIMESTAMPTZ '2025-03-01 03:00:00+00' AS stamp FROM fact_versions WHERE NOT in_conflict) s
        USING (product_id, craftsman_id, customer_id, order_created_date)
)
