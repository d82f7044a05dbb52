WITH $orders,
aged AS (
    SELECT *, year(order_created_date) - year(customer_birthday)
              - (strftime(order_created_date, '%m-%d') < strftime(customer_birthday, '%m-%d'))::INT AS years
    FROM dated_orders
)
SELECT if(years >= 0, years // 10 * 10, NULL)::INT AS age_band, product_type, count(*) AS count_order,
       count(DISTINCT customer_id) AS customers, sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM aged
GROUP BY age_band, product_type
