WITH $staged
SELECT craftsman_name, craftsman_email, customer_name, customer_email, product_name, product_description, product_price,
       order_created_date, count(DISTINCT order_id) AS orders, min(order_id) AS first_order_id,
       (product_price * (count(DISTINCT order_id) - 1))::DECIMAL(25, 2) AS lost_money
FROM staged
WHERE craftsman_name || craftsman_email || customer_name || customer_email IS NOT NULL
  AND product_name || product_description || product_price || order_created_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
HAVING orders > 1
