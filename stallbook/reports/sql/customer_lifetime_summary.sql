WITH $orders,
gaps AS (
    SELECT *, order_created_date - lag(order_created_date) OVER (PARTITION BY customer_id ORDER BY order_created_date) AS gap
    FROM dated_orders
)
SELECT customer_id, count(order_id) AS count_order, count(DISTINCT report_period) AS active_months,
       count(DISTINCT craftsman_id) AS craftsmen,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       sum(product_price)::DECIMAL(25, 2) AS customer_money, median(nullif(gap, 0))::DECIMAL(10, 1) AS median_gap_days
FROM d_customer
LEFT JOIN gaps USING (customer_id)
GROUP BY customer_id
