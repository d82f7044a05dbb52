WITH declared AS (
    SELECT 'craft_products_orders' AS table_name, count(*) AS row_count, unnest([
        'order_id', 'order_created_date', 'order_completion_date', 'order_status', 'craftsman_id',
        'craftsman_name', 'craftsman_address', 'craftsman_birthday', 'craftsman_email', 'product_id',
        'product_name', 'product_description', 'product_type', 'product_price', 'customer_id'
    ]) AS column_name
    FROM craft_products_orders
    UNION ALL
    SELECT 'source_customers', count(*), unnest([
        'customer_id', 'customer_name', 'customer_address', 'customer_birthday', 'customer_email'
    ])
    FROM source_customers
),
cells AS (
    SELECT 'craft_products_orders' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM craft_products_orders) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'source_customers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM source_customers) ON COLUMNS(*) INTO NAME column_name VALUE cell)
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
       if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM (SELECT *, split_part(column_name, '_', -1) NOT IN ('id', 'date', 'birthday', 'price') AS is_text FROM declared)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, is_text
