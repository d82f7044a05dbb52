-- The monthly figures of each edition of the orders in `reported`. The mean is worked out in whole cents.
figures AS (
    SELECT edition, customer_id, report_period,
           sum(product_price)::DECIMAL(25, 2) AS customer_money,
           round(sum(product_price) * 0.1)::BIGINT AS platform_money,
           count(*) AS count_order,
           (sign(sum(product_price)) * 0.01 * (((200 * abs(sum(product_price)))::HUGEINT + count(product_price))
               // nullif(2 * count(product_price), 0))::BIGINT)::DECIMAL(15, 2) AS avg_price_order,
           median(diff_order_date)::DECIMAL(10, 1) AS median_time_order_completed,
           count(*) FILTER (order_status = 'created') AS count_order_created,
           count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           count(*) FILTER (order_status <> 'done') AS count_order_not_done
    FROM reported
    GROUP BY edition, customer_id, report_period
)
