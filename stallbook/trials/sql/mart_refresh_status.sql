WITH $refreshed_mart
SELECT 'incremental' AS mode, 2::BIGINT AS release,
       count(*) AS changed_orders, count(DISTINCT customer_id) AS affected_customers,
       (SELECT count(*) FROM refreshed_mart WHERE action = 'inserted') AS inserted,
       (SELECT count(*) FROM refreshed_mart WHERE action = 'updated') AS updated,
       (SELECT count(*) FROM figures WHERE edition = 'after' AND customer_id IN (SELECT customer_id FROM changed))
           - (SELECT count(*) FROM refreshed_mart WHERE action <> 'kept') AS rejected,
       (SELECT mark_date FROM high_water) AS previous_mark,
       coalesce(timezone('UTC', max(dimension_stamp))::DATE, DATE '2025-03-01') AS logged_date
FROM changed
