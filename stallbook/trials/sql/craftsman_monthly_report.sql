WITH $orders
SELECT craftsman_id, report_period,
       round(sum(product_price) * 0.9, 2)::DECIMAL(25, 2) AS craftsman_money,
       round(sum(product_price) * 0.1)::BIGINT AS platform_money,
       count(*) AS count_order, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       median(diff_order_date)::DECIMAL(10, 1) AS median_time_order_completed,
       first(product_type ORDER BY n DESC, product_type NULLS LAST) AS top_product_category
FROM (SELECT *, count(*) OVER (PARTITION BY craftsman_id, report_period, product_type) AS n FROM dated_orders)
GROUP BY craftsman_id, report_period
