-- The ids are free, so id is left out.
WITH $orders, reported AS (SELECT 'all' AS edition, * FROM orders), $mart
SELECT * EXCLUDE (edition, wins_tie) FROM mart
