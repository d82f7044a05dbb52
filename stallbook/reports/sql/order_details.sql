WITH $orders
SELECT order_id, customer_id, customer_name, craftsman_id, craftsman_name, product_id, product_type, product_price,
       order_status, report_period, diff_order_date,
       if(customer_birthday <= DATE '2025-02-28',
          2025 - year(customer_birthday) - (strftime(customer_birthday, '%m-%d') > '02-28')::INT,
          2025 - year(customer_birthday) + (strftime(customer_birthday, '%m-%d') < '02-28')::INT)::INT AS customer_age
FROM orders
