WITH streamed AS (SELECT * FROM staged_facts WHERE order_created_date IS NOT NULL),
offered AS (
    SELECT order_id AS previous_id, * EXCLUDE (order_id) FROM f_order
    UNION ALL
    SELECT f.order_id, s.* FROM streamed s LEFT JOIN f_order f USING (product_id, craftsman_id, customer_id, order_created_date)
)
SELECT *
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY previous_id, product_id, craftsman_id, customer_id, order_created_date
    ORDER BY load_dttm DESC, order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
) = 1
