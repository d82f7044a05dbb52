SELECT timezone('UTC', s.load_dttm)::DATE AS load_date, order_status,
       count(*) AS updates, sum(product_price)::DECIMAL(25, 2) AS order_money
FROM (SELECT DISTINCT * FROM staged_facts) s
LEFT JOIN d_product USING (product_id)
GROUP BY ALL
