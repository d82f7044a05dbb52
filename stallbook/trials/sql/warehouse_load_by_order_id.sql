WITH $staged,
$merged_craftsmen,
$merged_customers,
$merged_products,
accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT order_id AS source_order_id, p.product_id, m.craftsman_id, c.customer_id,
               order_created_date, order_completion_date, order_status
        FROM staged
        JOIN merged_craftsmen m USING (craftsman_name, craftsman_email)
        JOIN merged_customers c USING (customer_name, customer_email)
        JOIN merged_products p USING (product_name, product_description, product_price)
    )
    QUALIFY order_created_date IS NULL
         OR count(*) OVER (PARTITION BY source_order_id, product_id, craftsman_id, customer_id, order_created_date) = 1
),
offered AS (
    SELECT *, TIMESTAMPTZ '2025-03-01 03:00:00+00' AS stamp, source_order_id = min(source_order_id) OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date
    ) AS is_first
    FROM accepted
),
facts AS (
    SELECT t.order_id AS previous_id, source_order_id, product_id, craftsman_id, customer_id, order_created_date,
           if(stamp IS NULL, t.order_completion_date, s.order_completion_date) AS order_completion_date,
           if(stamp IS NULL, t.order_status, s.order_status) AS order_status,
           coalesce(stamp, t.load_dttm) AS load_dttm,
           CASE WHEN stamp IS NULL THEN 'kept' WHEN t.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM (SELECT *, true AS is_first FROM f_order) t
    FULL JOIN offered s USING (product_id, craftsman_id, customer_id, order_created_date, is_first)
)
SELECT f.previous_id, source_order_id, f.action, customer_name, customer_email, craftsman_name, craftsman_email,
       product_name, product_price, order_created_date, order_completion_date, order_status, f.load_dttm
FROM facts f
LEFT JOIN merged_customers USING (customer_id)
LEFT JOIN merged_craftsmen USING (craftsman_id)
LEFT JOIN merged_products USING (product_id)
