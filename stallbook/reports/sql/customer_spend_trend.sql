WITH $orders,
calendar AS (
    SELECT customer_id, strftime(unnest(generate_series(
        date_trunc('month', min(order_created_date)), max(order_created_date), INTERVAL 1 MONTH
    )), '%Y-%m') AS report_period
    FROM dated_orders
    GROUP BY customer_id
),
series AS (
    SELECT customer_id, report_period, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
    FROM calendar
    LEFT JOIN dated_orders USING (customer_id, report_period)
    GROUP BY customer_id, report_period
)
SELECT *, (customer_money - lag(customer_money) OVER life)::DECIMAL(25, 2) AS money_change,
       (sum(customer_money) OVER (life ROWS 2 PRECEDING))::DECIMAL(25, 2) AS money_3_months,
       (sum(customer_money) OVER life)::DECIMAL(25, 2) AS money_to_date
FROM series
WINDOW life AS (PARTITION BY customer_id ORDER BY report_period)
