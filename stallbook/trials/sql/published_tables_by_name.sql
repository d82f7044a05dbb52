WITH $refreshed_mart
SELECT edition AS phase, report_period, count(*) AS customers, sum(count_order)::BIGINT AS count_order,
       sum(customer_money)::DECIMAL(25, 2) AS customer_money, facts,
       (SELECT count(*) FROM load_dates) + (edition = 'after')::BIGINT AS log_rows
FROM mart
JOIN (SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS facts FROM f_order GROUP BY ALL)
    USING (report_period)
WHERE wins_tie
GROUP BY edition, report_period, facts
