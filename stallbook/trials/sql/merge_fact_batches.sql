-- The ids of inserted rows are free, so order_id is left out.
WITH undisputed AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM staged_facts)
    QUALIFY order_created_date IS NULL
         OR count(*) OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date, load_dttm) = 1
),
newest AS (
    SELECT *
    FROM undisputed
    QUALIFY order_created_date IS NULL
         OR load_dttm = max(load_dttm) OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date)
)
SELECT t.order_id AS previous_id, product_id, craftsman_id, customer_id, order_created_date,
       CASE WHEN t.order_id IS NULL THEN 'inserted' WHEN s.load_dttm > t.load_dttm THEN 'updated' ELSE 'kept' END AS action,
       if(action = 'kept', t.order_completion_date, s.order_completion_date) AS order_completion_date,
       if(action = 'kept', t.order_status, s.order_status) AS order_status,
       greatest(t.load_dttm, s.load_dttm) AS load_dttm
FROM f_order t
FULL JOIN newest s USING (product_id, craftsman_id, customer_id, order_created_date)
