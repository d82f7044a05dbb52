WITH states AS (
    SELECT customer_name, customer_email, load_dttm, max(customer_address) AS customer_address
    FROM staged_customers
    WHERE customer_name || customer_email IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT *
    FROM states
    WINDOW life AS (PARTITION BY customer_name, customer_email ORDER BY load_dttm)
    QUALIFY row_number() OVER life = 1 OR customer_address IS DISTINCT FROM lag(customer_address) OVER life
)
SELECT customer_name, customer_email, (row_number() OVER life)::INT AS version_no, customer_address,
       load_dttm AS valid_from, lead(load_dttm) OVER life AS valid_to
FROM moves
WINDOW life AS (PARTITION BY customer_name, customer_email ORDER BY load_dttm)
