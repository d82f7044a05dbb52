WITH $orders, reported AS (SELECT 'all' AS edition, * FROM orders), $mart
SELECT customer_id, report_period, tied_categories, tied_craftsmen, tied_categories * tied_craftsmen AS copies,
       (customer_money * (copies - 1))::DECIMAL(30, 2) AS overcounted_money
FROM figures
JOIN (SELECT customer_id, count(*) AS tied_categories FROM best_categories GROUP BY ALL) USING (customer_id)
JOIN (SELECT customer_id, count(*) AS tied_craftsmen FROM best_craftsmen GROUP BY ALL) USING (customer_id)
WHERE report_period IS NOT NULL AND copies > 1
