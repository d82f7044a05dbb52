WITH streamed_facts AS (SELECT * FROM staged_facts WHERE order_created_date IS NOT NULL),
facts AS (
    SELECT *
    FROM (
        SELECT * FROM f_order WHERE order_created_date IS NOT NULL
        UNION ALL BY NAME
        SELECT f.order_id, s.*
        FROM streamed_facts s LEFT JOIN f_order f USING (product_id, craftsman_id, customer_id, order_created_date)
    )
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id, craftsman_id, customer_id, order_created_date
        ORDER BY load_dttm DESC, order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
    ) = 1
),
-- New customers are left out: no fact can name them.
customers AS (
    SELECT *
    FROM (
        SELECT * FROM d_customer
        UNION ALL BY NAME
        SELECT d.customer_id, s.* FROM staged_customers s JOIN d_customer d USING (customer_name, customer_email)
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY load_dttm DESC, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
    ) = 1
)
SELECT customer_id, strftime(order_created_date, '%Y-%m') AS report_period, customer_address, customer_birthday,
       count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS customer_money,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done
FROM facts JOIN customers USING (customer_id) JOIN d_craftsman USING (craftsman_id) JOIN d_product USING (product_id)
GROUP BY ALL
