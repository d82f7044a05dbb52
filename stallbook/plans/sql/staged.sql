-- Every source order row with every row of its customer.
staged AS (SELECT * FROM craft_products_orders JOIN source_customers USING (customer_id))
