-- Per city: raw rows, hours, hours with several rows, largest hour, exact repeats.
WITH keyed AS (SELECT * FROM observations WHERE city IS NOT NULL AND recorded_at IS NOT NULL),
distinct_rows AS (
    SELECT city, recorded_at, count(*) AS copies
    FROM keyed
    GROUP BY city, country, latitude, longitude, recorded_at, temperature_c, humidity_pct,
        precipitation_mm, wind_speed_kmh, weather_code, ingested_at
),
hours AS (
    SELECT city, recorded_at, sum(copies) AS rows_in_hour, count(*) AS distinct_in_hour
    FROM distinct_rows GROUP BY city, recorded_at
)
SELECT city,
    CAST(sum(rows_in_hour) AS BIGINT) AS raw_rows,
    CAST(count(*) AS BIGINT) AS hours,
    CAST(count(*) FILTER (WHERE rows_in_hour > 1) AS BIGINT) AS multi_version_hours,
    CAST(max(rows_in_hour) AS BIGINT) AS max_versions,
    CAST(sum(rows_in_hour) - sum(distinct_in_hour) AS BIGINT) AS repeated_rows
FROM hours GROUP BY city
