-- The report's high-water mark, as a date and as that date's midnight.
high_water AS (
    SELECT mark_date, timezone('UTC', mark_date::TIMESTAMP) AS mark
    FROM (SELECT coalesce(max(load_dttm), DATE '1900-01-01') AS mark_date FROM load_dates)
)
