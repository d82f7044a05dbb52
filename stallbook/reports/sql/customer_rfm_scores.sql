WITH $orders,
buyers AS (
    SELECT customer_id, max(order_created_date) AS last_order_date, count(*) AS count_order,
           coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
    FROM dated_orders
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY count_order) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY customer_money) - 1) // count(*) OVER ())::INT AS money_score
FROM buyers
