WITH $staged,
winners AS (
    SELECT *, TIMESTAMPTZ '2025-03-01 03:00:00+00' AS stamp
    FROM staged
    WHERE craftsman_name || craftsman_email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY craftsman_name, craftsman_email
        ORDER BY order_created_date DESC NULLS LAST, order_id DESC,
                 craftsman_birthday DESC NULLS LAST, craftsman_address DESC NULLS LAST
    ) = 1
)
SELECT t.craftsman_id AS previous_id, craftsman_name,
       if(stamp IS NULL, t.craftsman_address, w.craftsman_address) AS craftsman_address,
       if(stamp IS NULL, t.craftsman_birthday, w.craftsman_birthday) AS craftsman_birthday,
       craftsman_email, coalesce(stamp, t.load_dttm) AS load_dttm,
       CASE WHEN stamp IS NULL THEN 'kept' WHEN t.craftsman_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM d_craftsman t
FULL JOIN winners w USING (craftsman_name, craftsman_email)
