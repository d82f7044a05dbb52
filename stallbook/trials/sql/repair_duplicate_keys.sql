WITH repointed AS (
    SELECT f.* REPLACE (
        coalesce(p.survivor, f.product_id) AS product_id,
        coalesce(m.survivor, f.craftsman_id) AS craftsman_id,
        coalesce(c.survivor, f.customer_id) AS customer_id
    )
    FROM f_order f
    LEFT JOIN (
        SELECT product_id AS id, min(product_id) OVER (PARTITION BY product_name, product_description, product_price) AS survivor
        FROM d_product WHERE product_name || product_description || product_price IS NOT NULL
    ) p ON p.id = f.product_id
    LEFT JOIN (
        SELECT craftsman_id AS id, min(craftsman_id) OVER (PARTITION BY craftsman_name, craftsman_email) AS survivor
        FROM d_craftsman WHERE craftsman_name || craftsman_email IS NOT NULL
    ) m ON m.id = f.craftsman_id
    LEFT JOIN (
        SELECT customer_id AS id, min(customer_id) OVER (PARTITION BY customer_name, customer_email) AS survivor
        FROM d_customer WHERE customer_name || customer_email IS NOT NULL
    ) c ON c.id = f.customer_id
)
SELECT * EXCLUDE (load_dttm), count(*) OVER copies AS folded_rows
FROM repointed
WINDOW copies AS (
    PARTITION BY product_id, craftsman_id, customer_id, order_created_date, if(order_created_date IS NULL, order_id, NULL)
)
QUALIFY row_number() OVER (copies ORDER BY load_dttm DESC, order_id DESC) = 1
