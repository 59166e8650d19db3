-- Missing hours between each place's first and last stored hour, listed one by one.
WITH held AS (
    SELECT DISTINCT city, date_trunc('hour', recorded_at) AS hour
    FROM observations WHERE city IS NOT NULL AND recorded_at IS NOT NULL
),
spans AS (SELECT city, min(hour) AS first, max(hour) AS last FROM held GROUP BY city),
hours AS (SELECT city, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM spans),
missing AS (SELECT * FROM hours ANTI JOIN held USING (city, hour))
SELECT l.location_id, l.city, l.active, CAST(year(m.hour) * 100 + month(m.hour) AS INTEGER) AS year_month,
    min(CAST(m.hour AS DATE)) AS start_date, max(CAST(m.hour AS DATE)) AS end_date, count(*) AS missing_hours
FROM missing m JOIN locations l ON l.city = m.city
GROUP BY ALL
