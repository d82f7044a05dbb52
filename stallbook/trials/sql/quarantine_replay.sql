WITH $merged_warehouse,
-- A complete key that the load left without a dimension row is in quarantine, and has no id yet.
versions AS (
    SELECT DISTINCT p.product_id, m.craftsman_id, c.customer_id, craftsman_name, craftsman_email,
           customer_name, customer_email, product_name, product_description, product_price,
           order_created_date, order_completion_date, order_status,
           if(p.product_id IS NULL OR m.craftsman_id IS NULL OR c.customer_id IS NULL, 'dimension', 'fact') AS cause
    FROM staged
    LEFT JOIN merged_craftsmen m USING (craftsman_name, craftsman_email)
    LEFT JOIN merged_customers c USING (customer_name, customer_email)
    LEFT JOIN merged_products p USING (product_name, product_description, product_price)
    WHERE craftsman_name || craftsman_email || customer_name || customer_email
          || product_name || product_description || product_price IS NOT NULL
),
winners AS (
    SELECT *
    FROM versions
    WINDOW same_key AS (
        PARTITION BY product_id, craftsman_id, customer_id, craftsman_name, craftsman_email, customer_name,
                     customer_email, product_name, product_description, product_price, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY if(order_created_date IS NULL, cause = 'dimension',
               row_number() OVER same_key = 1 AND (cause = 'dimension' OR count(*) OVER same_key > 1))
)
SELECT cause, f.order_id AS previous_id, craftsman_name, craftsman_email, customer_name, customer_email,
       product_name, product_description, product_price, order_created_date, w.order_completion_date, w.order_status
FROM winners w LEFT JOIN f_order f USING (product_id, craftsman_id, customer_id, order_created_date)
