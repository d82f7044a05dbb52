WITH $orders, reported AS (SELECT 'all' AS edition, * FROM dated_orders), $figures,
favourites AS (
    SELECT customer_id, first(craftsman_id ORDER BY n DESC, craftsman_id) AS top_craftsman_id
    FROM (SELECT customer_id, craftsman_id, count(*) AS n FROM dated_orders GROUP BY ALL)
    GROUP BY customer_id
)
SELECT customer_id, report_period, count_order, customer_money, platform_money, count_order_done,
       median_time_order_completed, top_craftsman_id
FROM figures
JOIN favourites USING (customer_id)
