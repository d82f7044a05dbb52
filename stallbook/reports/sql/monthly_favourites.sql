WITH $orders
SELECT customer_id, report_period,
       first(product_type ORDER BY same_type DESC, product_type NULLS LAST) AS top_product_category,
       max(same_type) AS category_orders,
       first(craftsman_id ORDER BY same_craftsman DESC, craftsman_id) AS top_craftsman_id,
       max(same_craftsman) AS craftsman_orders
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, report_period, product_type) AS same_type,
           count(*) OVER (PARTITION BY customer_id, report_period, craftsman_id) AS same_craftsman
    FROM dated_orders
)
GROUP BY customer_id, report_period
