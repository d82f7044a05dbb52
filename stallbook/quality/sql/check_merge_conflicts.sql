WITH $staged,
mentions (dimension, key_name, key_detail, key_price, version, order_id) AS (
    SELECT 'craftsman', craftsman_name, craftsman_email, NULL, [craftsman_address, craftsman_birthday::TEXT], order_id
    FROM staged
    UNION ALL
    SELECT 'customer', customer_name, customer_email, NULL, [customer_address, customer_birthday::TEXT], order_id
    FROM staged
    UNION ALL
    SELECT 'product', product_name, product_description, product_price, [product_type], order_id
    FROM staged WHERE product_price IS NOT NULL
),
members (dimension, key_name, key_detail, key_price) AS (
    SELECT 'craftsman', craftsman_name, craftsman_email, NULL FROM d_craftsman
    UNION ALL SELECT 'customer', customer_name, customer_email, NULL FROM d_customer
    UNION ALL SELECT 'product', product_name, product_description, product_price FROM d_product
)
SELECT dimension, key_name, key_detail, key_price::DECIMAL(15, 2) AS key_price, count(DISTINCT version) AS versions,
       count(DISTINCT order_id) AS orders, count(*) FILTER (version IS NULL) AS target_rows
FROM (FROM mentions UNION ALL BY NAME FROM members)
WHERE key_name || key_detail IS NOT NULL
GROUP BY ALL
HAVING versions > 1
