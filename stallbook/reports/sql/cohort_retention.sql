WITH $orders,
placed AS (SELECT *, min(order_created_date) OVER (PARTITION BY customer_id) AS first_day FROM dated_orders),
sizes AS (SELECT strftime(first_day, '%Y-%m') AS cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort, date_diff('month', first_day, order_created_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM placed
JOIN sizes ON cohort = strftime(first_day, '%Y-%m')
GROUP BY cohort, months_since, cohort_size
