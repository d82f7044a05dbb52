-- The ids of inserted rows are free, so product_id is left out.
WITH $staged, $merged_products
SELECT * EXCLUDE (product_id, differs) FROM merged_products
