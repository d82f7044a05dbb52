-- The craftsman dimension after merging the rows in `staged`.
craftsman_versions AS (
    SELECT *, craftsman_name || craftsman_email IS NOT NULL
              AND count(*) OVER (PARTITION BY craftsman_name, craftsman_email) > 1 AS in_conflict,
           (SELECT coalesce(max(craftsman_id), 0) FROM (FROM d_craftsman UNION ALL BY NAME FROM f_order))
              + row_number() OVER () AS free_id
    FROM (SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM staged GROUP BY ALL)
),
merged_craftsmen AS MATERIALIZED (
    SELECT coalesce(t.craftsman_id, free_id) AS craftsman_id, t.craftsman_id AS previous_id,
           craftsman_name,
           if(s.stamp IS NULL, t.craftsman_address, s.craftsman_address) AS craftsman_address,
           if(s.stamp IS NULL, t.craftsman_birthday, s.craftsman_birthday) AS craftsman_birthday,
           craftsman_email,
           coalesce(s.stamp, t.load_dttm) AS load_dttm,
           CASE WHEN s.stamp IS NULL THEN 'kept' WHEN previous_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           t.craftsman_address IS DISTINCT FROM s.craftsman_address
               OR t.craftsman_birthday IS DISTINCT FROM s.craftsman_birthday AS differs
    FROM d_craftsman t
    FULL JOIN (SELECT *, TIMESTAMPTZ '2025-03-01 03:00:00+00' AS stamp FROM craftsman_versions WHERE NOT in_conflict) s
        USING (craftsman_name, craftsman_email)
)
