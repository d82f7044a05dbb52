-- The mart after one incremental refresh from the mark, with what the refresh did to each row.
$orders,
$high_water,
reported AS (
    SELECT 'after' AS edition, * FROM orders
    UNION ALL
    SELECT 'before', * FROM orders WHERE load_dttm <= (SELECT mark FROM high_water)
),
$mart,
changed AS (SELECT * FROM orders WHERE changed_at > (SELECT mark FROM high_water)),
refreshed_mart AS (
    SELECT later.* EXCLUDE (edition, wins_tie),
           CASE WHEN later.customer_id NOT IN (SELECT customer_id FROM changed) THEN 'kept'
                WHEN earlier.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM mart later
    LEFT JOIN (SELECT * FROM mart WHERE edition = 'before' AND wins_tie) earlier
           ON earlier.customer_id = later.customer_id AND earlier.report_period = later.report_period
    WHERE later.edition = 'after' AND later.wins_tie
)
