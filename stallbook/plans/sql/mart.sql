-- The rows that the mart accepts, per edition of the orders in `reported`. `wins_tie` marks one per month.
$figures,
category_counts AS (SELECT edition, customer_id, product_type, count(*) AS n FROM reported GROUP BY ALL),
craftsman_counts AS (SELECT edition, customer_id, craftsman_id, count(*) AS n FROM reported GROUP BY ALL),
best_categories AS (
    SELECT edition, customer_id, product_type AS top_product_category,
           row_number() OVER (PARTITION BY edition, customer_id ORDER BY n DESC, product_type NULLS LAST) AS category_no
    FROM category_counts
    QUALIFY n = max(n) OVER (PARTITION BY edition, customer_id)
),
best_craftsmen AS (
    SELECT edition, customer_id, craftsman_id AS top_craftsman_id,
           row_number() OVER (PARTITION BY edition, customer_id ORDER BY n DESC, craftsman_id) AS craftsman_no
    FROM craftsman_counts
    QUALIFY n = max(n) OVER (PARTITION BY edition, customer_id)
),
mart AS (
    SELECT edition, category_no = 1 AND craftsman_no = 1 AS wins_tie, c.* EXCLUDE (load_dttm),
           customer_money::DECIMAL(15, 2) AS customer_money, platform_money, count_order,
           avg_price_order::DECIMAL(10, 2) AS avg_price_order, median_time_order_completed,
           top_product_category, top_craftsman_id, COLUMNS('^count_order_'), report_period
    FROM d_customer c
    JOIN figures USING (customer_id)
    JOIN best_categories USING (edition, customer_id)
    JOIN best_craftsmen USING (edition, customer_id)
    WHERE abs(figures.customer_money) < 10000000000000 AND abs(figures.avg_price_order) < 100000000
      AND customer_name || customer_address || customer_birthday || customer_email IS NOT NULL
      AND top_product_category || report_period IS NOT NULL
)
