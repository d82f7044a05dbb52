WITH $staged, $merged_customers
SELECT m.customer_name, m.customer_email, previous_id, action,
       d.customer_address AS old_address, m.customer_address AS new_address,
       d.customer_birthday AS old_birthday, m.customer_birthday AS new_birthday
FROM merged_customers m
LEFT JOIN d_customer d ON d.customer_id = m.previous_id
WHERE m.customer_name || m.customer_email IS NOT NULL AND (action = 'inserted' OR action = 'updated' AND differs)
