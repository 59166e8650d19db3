-- Per active place, 2024-05-01 .. 2024-07-31 cut at calendar-month boundaries.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(DATE '2024-05-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT l.location_id,
    greatest(m.month_start, DATE '2024-05-01') AS start_date,
    least(CAST(last_day(m.month_start) AS DATE), DATE '2024-07-31') AS end_date,
    CAST(year(greatest(m.month_start, DATE '2024-05-01')) * 100 + month(greatest(m.month_start, DATE '2024-05-01')) AS INTEGER) AS year_month,
    'Africa/Nairobi' AS timezone
FROM locations l, months m
WHERE l.active
