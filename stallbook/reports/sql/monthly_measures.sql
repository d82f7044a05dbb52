WITH $orders, reported AS (SELECT 'all' AS edition, * FROM orders), $figures
SELECT * EXCLUDE (edition) FROM figures
