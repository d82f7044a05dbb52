WITH $orders,
placed AS (
    SELECT 'category' AS level, report_period AS period, product_type, customer_id, product_price FROM dated_orders
    UNION ALL SELECT 'month', report_period, NULL, customer_id, product_price FROM dated_orders
    UNION ALL SELECT 'year', report_period[:4], NULL, customer_id, product_price FROM dated_orders
    UNION ALL SELECT 'total', 'all', NULL, customer_id, product_price FROM dated_orders
)
SELECT level, period, product_type, count(*) AS count_order, count(DISTINCT customer_id) AS customers,
       sum(product_price)::DECIMAL(25, 2) AS turnover, (sum(product_price) * 0.1)::DECIMAL(26, 3) AS platform_fee
FROM placed
GROUP BY level, period, product_type
