WITH states AS (
    SELECT (product_id, craftsman_id, customer_id, order_created_date) AS order_key, load_dttm, max(order_status) AS status
    FROM staged_facts
    WHERE order_created_date IS NOT NULL AND order_status IS NOT NULL
    GROUP BY ALL
),
stays AS (
    SELECT *, timezone('UTC', load_dttm)::DATE AS day
    FROM states
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_key ORDER BY load_dttm)
),
steps AS (
    SELECT lag(status) OVER life AS from_status, status AS to_status, day - lag(day) OVER life AS days
    FROM stays
    WINDOW life AS (PARTITION BY order_key ORDER BY load_dttm)
)
SELECT from_status, to_status, count(*) AS transitions, median(days)::DECIMAL(10, 1) AS median_days
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
