WITH queued AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, min(load_dttm) AS first_seen
    FROM staged_facts
    WHERE order_created_date IS NOT NULL
    GROUP BY ALL
),
moves AS (SELECT customer_name, customer_email, load_dttm, max(customer_address) AS address FROM staged_customers GROUP BY ALL)
SELECT q.*, if(m.load_dttm IS NULL, d.customer_address, m.address) AS customer_address, m.load_dttm AS address_dttm
FROM queued q
JOIN d_customer d ON d.customer_id = q.customer_id
ASOF LEFT JOIN moves m
    ON m.customer_name = d.customer_name AND m.customer_email = d.customer_email AND q.first_seen >= m.load_dttm
