-- The facts whose three ids are found in their dimensions, with all their columns.
orders AS (
    SELECT f.*, m.* EXCLUDE (craftsman_id, load_dttm), c.* EXCLUDE (customer_id, load_dttm),
           p.* EXCLUDE (product_id, load_dttm),
           m.load_dttm AS craftsman_stamp, c.load_dttm AS customer_stamp, p.load_dttm AS product_stamp,
           greatest(m.load_dttm, c.load_dttm, p.load_dttm) AS dimension_stamp,
           greatest(f.load_dttm, m.load_dttm, c.load_dttm, p.load_dttm) AS changed_at,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           (f.order_completion_date - f.order_created_date)::INT AS diff_order_date
    FROM f_order f
    JOIN d_craftsman m ON m.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
),
dated_orders AS (SELECT * FROM orders WHERE order_created_date IS NOT NULL)
