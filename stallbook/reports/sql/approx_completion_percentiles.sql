WITH durations AS (
    SELECT product_type, strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS count_order,
           list_sort(list((order_completion_date - order_created_date)::INT)) AS days
    FROM f_order
    JOIN d_product USING (product_id)
    WHERE order_completion_date - order_created_date IS NOT NULL
    GROUP BY ALL
)
SELECT product_type, report_period, count_order, days[(50 * count_order + 99) // 100] AS p50_days,
       days[(90 * count_order + 99) // 100] AS p90_days, days[(99 * count_order + 99) // 100] AS p99_days
FROM durations
