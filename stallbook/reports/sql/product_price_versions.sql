WITH demand AS (
    SELECT product_id, count(*) AS n, min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date
    FROM f_order
    GROUP BY product_id
)
SELECT product_id, min(product_id) OVER listing AS listing_id, (row_number() OVER listing)::INT AS version_no,
       product_price, (product_price - lag(product_price) OVER listing)::DECIMAL(16, 2) AS price_change,
       coalesce(n, 0) AS count_order, first_order_date, last_order_date
FROM d_product
LEFT JOIN demand USING (product_id)
WHERE product_name || product_description || product_price IS NOT NULL
WINDOW listing AS (PARTITION BY product_name, product_description ORDER BY product_id)
