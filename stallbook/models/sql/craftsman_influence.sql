WITH RECURSIVE ties AS (SELECT customer_id, craftsman_id, count(*) AS weight FROM f_order GROUP BY ALL),
arcs AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY from_craftsman, sender) AS part
    FROM (
        SELECT false AS from_craftsman, customer_id AS sender, craftsman_id AS receiver, weight FROM ties
        UNION ALL
        SELECT true, craftsman_id, customer_id, weight FROM ties
    )
),
scores (iteration, is_craftsman, id, score) AS (
    SELECT DISTINCT 0, from_craftsman, sender, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT iteration + 1, NOT is_craftsman, receiver, 0.15 + 0.85 * sum(score * part)
    FROM scores
    JOIN arcs ON from_craftsman = is_craftsman AND sender = id
    WHERE iteration < 20
    GROUP BY iteration, is_craftsman, receiver
)
SELECT craftsman_id, count(*) AS customers, score
FROM ties
JOIN scores ON id = craftsman_id
WHERE is_craftsman AND iteration = 20
GROUP BY craftsman_id, score
