WITH streamed AS (SELECT * FROM staged_customers WHERE customer_name || customer_email IS NOT NULL),
offered AS (
    SELECT customer_id AS previous_id, * EXCLUDE (customer_id) FROM d_customer
    UNION ALL
    SELECT d.customer_id, s.* FROM streamed s LEFT JOIN d_customer d USING (customer_name, customer_email)
)
SELECT *
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY previous_id, customer_name, customer_email
    ORDER BY load_dttm DESC, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
) = 1
