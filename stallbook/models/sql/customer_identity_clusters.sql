WITH RECURSIVE firsts AS (
    SELECT customer_id AS a, min(customer_id) OVER (
        PARTITION BY translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS b
    FROM d_customer
    WHERE trim(customer_email, ' ') <> ''
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, customer_birthday)
    FROM d_customer
    WHERE trim(customer_name, ' ') <> '' AND customer_birthday IS NOT NULL
),
links AS (SELECT a, b FROM firsts UNION SELECT b, a FROM firsts),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM d_customer WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
