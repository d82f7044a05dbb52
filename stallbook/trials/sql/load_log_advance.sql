WITH $orders, $high_water
SELECT id, load_dttm, false AS is_new FROM load_dates
UNION ALL
SELECT (SELECT coalesce(max(id), 0) + 1 FROM load_dates),
       coalesce(timezone('UTC', max(dimension_stamp))::DATE, DATE '2025-03-01'), true
FROM orders
WHERE changed_at > (SELECT mark FROM high_water)
