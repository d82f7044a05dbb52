-- The ids of inserted rows are free, so customer_id is left out.
WITH $staged, $merged_customers
SELECT * EXCLUDE (customer_id, differs) FROM merged_customers
