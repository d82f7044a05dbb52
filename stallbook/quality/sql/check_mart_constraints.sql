WITH $orders, reported AS (SELECT 'all' AS edition, * FROM orders), $mart,
findings AS (
    SELECT customer_id, report_period, unnest([
        if(customer_name IS NULL, ['customer_name', 'null'], NULL),
        if(customer_address IS NULL, ['customer_address', 'null'], NULL),
        if(customer_birthday IS NULL, ['customer_birthday', 'null'], NULL),
        if(customer_email IS NULL, ['customer_email', 'null'], NULL),
        if(report_period IS NULL, ['report_period', 'null'], NULL),
        if(customer_money IS NULL, ['customer_money', 'null'], NULL),
        if(customer_money IS NULL, ['platform_money', 'null'], NULL),
        if(customer_money IS NULL, ['avg_price_order', 'null'], NULL),
        if(category_no IS NOT NULL, ['top_product_category', 'null'], NULL),
        if(abs(customer_money) >= 10000000000000, ['customer_money', 'overflow'], NULL),
        if(abs(avg_price_order) >= 100000000, ['avg_price_order', 'overflow'], NULL)
    ]) AS finding
    FROM figures
    JOIN d_customer USING (customer_id)
    LEFT JOIN (SELECT * FROM best_categories WHERE top_product_category IS NULL) USING (customer_id)
)
SELECT customer_id, report_period, finding[1] AS column_name, finding[2] AS problem
FROM findings
WHERE finding IS NOT NULL
