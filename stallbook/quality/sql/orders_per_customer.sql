WITH counted AS (
    SELECT 'source' AS origin, count(DISTINCT order_id) AS orders
    FROM source_customers LEFT JOIN craft_products_orders USING (customer_id)
    GROUP BY customer_id
    UNION ALL
    SELECT 'warehouse', count(order_id) FROM d_customer LEFT JOIN f_order USING (customer_id) GROUP BY customer_id
)
SELECT origin, orders, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
FROM counted
GROUP BY origin, orders
