WITH $orders,
counted AS (SELECT * FROM dated_orders WHERE diff_order_date IS NULL OR diff_order_date >= 0),
calendar AS (
    SELECT unnest(generate_series(min(order_created_date), max(order_created_date), INTERVAL 1 DAY))::DATE AS day
    FROM counted
),
starts AS (SELECT order_created_date AS day, count(*) AS n, sum(product_price) AS money FROM counted GROUP BY ALL),
stops AS (SELECT order_completion_date AS day, count(*) AS n, sum(product_price) AS money FROM counted GROUP BY ALL)
SELECT day, coalesce(starts.n, 0) AS opened, coalesce(stops.n, 0) AS completed,
       (sum(opened - completed) OVER (ORDER BY day))::BIGINT AS open_orders,
       (sum(coalesce(starts.money, 0) - coalesce(stops.money, 0)) OVER (ORDER BY day))::DECIMAL(25, 2) AS open_money
FROM calendar
LEFT JOIN starts USING (day)
LEFT JOIN stops USING (day)
