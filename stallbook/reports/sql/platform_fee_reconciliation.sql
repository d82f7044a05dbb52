WITH $orders,
fees AS (
    SELECT customer_id, report_period, sum(product_price) * 0.1 AS fee
    FROM dated_orders
    WHERE product_price IS NOT NULL
    GROUP BY ALL
)
SELECT report_period, count(*) AS customers, sum(round(fee))::BIGINT AS booked_fee, sum(fee)::DECIMAL(26, 3) AS exact_fee,
       (booked_fee - exact_fee)::DECIMAL(26, 3) AS gap, count(*) FILTER (round(fee) = 0) AS zero_fee_customers
FROM fees
GROUP BY report_period
