WITH last_rows AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_status, load_dttm AS last_seen
    FROM staged_facts
    WHERE order_created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date
        ORDER BY load_dttm DESC, order_status DESC NULLS LAST
    ) = 1
)
SELECT *
FROM last_rows
WHERE order_status IN ('created', 'in progress', 'delivery')
  AND last_seen < (SELECT max(load_dttm) - INTERVAL 336 HOURS FROM staged_facts)
