WITH $merged_warehouse,
seen AS (
    SELECT 'stopped' AS phase, 'd_craftsman' AS table_name, list(load_dttm) AS stamps FROM d_craftsman
    UNION ALL SELECT 'stopped', 'd_customer', list(load_dttm) FROM d_customer
    UNION ALL SELECT 'stopped', 'd_product', list(load_dttm) FROM d_product
    UNION ALL SELECT 'stopped', 'f_order', list(load_dttm) FROM f_order
    UNION ALL SELECT 'restarted', 'd_craftsman', list(load_dttm) FROM merged_craftsmen
    UNION ALL SELECT 'restarted', 'd_customer', list(load_dttm) FROM merged_customers
    UNION ALL SELECT 'restarted', 'd_product', list(load_dttm) FROM merged_products
    UNION ALL SELECT 'restarted', 'f_order', list(load_dttm) FROM merged_facts
)
SELECT phase, table_name, count(stamp) AS row_count, count(stamp) AS distinct_ids,
       count(*) FILTER (stamp = TIMESTAMPTZ '2025-03-01 03:00:00+00') AS stamped_rows
FROM (SELECT phase, table_name, unnest(coalesce(stamps, [NULL])) AS stamp FROM seen)
GROUP BY phase, table_name
