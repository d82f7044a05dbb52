SELECT *, (SELECT coalesce(max(customer_id), 0) FROM d_customer)
          + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id
FROM (
    SELECT customer_name, customer_email FROM staged_customers WHERE customer_name || customer_email IS NOT NULL
    EXCEPT
    SELECT customer_name, customer_email FROM d_customer
)
