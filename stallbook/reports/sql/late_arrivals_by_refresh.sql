WITH marks AS (SELECT DISTINCT load_dttm AS day, timezone('UTC', load_dttm::TIMESTAMP) AS midnight FROM load_dates),
placed AS (
    SELECT *, date_trunc('month', order_created_date) AS month,
           coalesce((SELECT max(day) FROM marks WHERE midnight < f.load_dttm), DATE '1900-01-01') AS mark_date
    FROM f_order f
)
SELECT mark_date, count(*) AS facts, count(DISTINCT customer_id) AS customers, count(DISTINCT month) AS months_touched,
       count(*) FILTER (month < date_trunc('month', mark_date)) AS late_facts,
       max(timezone('UTC', load_dttm)::DATE - order_created_date)::INT AS max_lag_days
FROM placed
GROUP BY mark_date
