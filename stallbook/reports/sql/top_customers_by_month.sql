WITH $orders,
spend AS (
    SELECT report_period, customer_id, customer_name, sum(product_price)::DECIMAL(25, 2) AS customer_money
    FROM dated_orders
    WHERE product_price IS NOT NULL
    GROUP BY ALL
)
SELECT report_period,
       (row_number() OVER (PARTITION BY report_period ORDER BY customer_money DESC, customer_id))::INT AS position,
       customer_id, customer_name, customer_money,
       customer_money::DOUBLE / nullif(sum(customer_money) OVER (PARTITION BY report_period), 0)::DOUBLE AS share
FROM spend
QUALIFY position <= 10
