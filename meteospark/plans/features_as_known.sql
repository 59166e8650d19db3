-- Features of each day from the versions stored before it began, local time being UTC+3.
WITH versions AS (
    SELECT city, country, latitude, longitude, recorded_at, temperature_c, humidity_pct, precipitation_mm,
        wind_speed_kmh, weather_code, ingested_at
    FROM observations
    UNION ALL
    SELECT city, country, latitude, longitude, recorded_at, temperature_c, humidity_pct, precipitation_mm,
        wind_speed_kmh, weather_code, ingested_at
    FROM restored_observations
),
known AS (
    SELECT v.*, CAST(recorded_at AS DATE) + CAST(k AS INTEGER) AS day, k
    FROM versions v, range(1, 8) AS ahead(k)
    WHERE city IS NOT NULL AND recorded_at IS NOT NULL
        AND ingested_at + INTERVAL 3 HOUR < CAST(CAST(recorded_at AS DATE) + CAST(k AS INTEGER) AS TIMESTAMP)
),
newest AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (
        PARTITION BY city, recorded_at, k
        ORDER BY ingested_at DESC, temperature_c ASC NULLS LAST, humidity_pct ASC NULLS LAST,
            precipitation_mm ASC NULLS LAST, wind_speed_kmh ASC NULLS LAST, weather_code ASC NULLS LAST,
            country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST
    ) = 1
),
whole AS (
    SELECT city, country, day, k,
        CASE WHEN NOT isnan(temperature_c) THEN CAST(round_even(temperature_c * 1000, 0) AS BIGINT) END AS qt,
        CASE WHEN NOT isnan(humidity_pct) THEN CAST(round_even(humidity_pct * 1000, 0) AS BIGINT) END AS qh,
        CASE WHEN NOT isnan(precipitation_mm) THEN CAST(round_even(precipitation_mm * 1000, 0) AS BIGINT) END AS qp,
        CASE WHEN NOT isnan(wind_speed_kmh) THEN CAST(round_even(wind_speed_kmh * 1000, 0) AS BIGINT) END AS qw
    FROM newest
),
known_days AS (
    SELECT city, country, day, k,
        round_even(CAST(sum(qt) AS DOUBLE) / NULLIF(count(qt) * 10, 0), 0) / 100 + 0.0 AS temp,
        round_even(CAST(sum(qh) AS DOUBLE) / NULLIF(count(qh) * 10, 0), 0) / 100 + 0.0 AS humidity,
        CAST(sum(qp) AS DOUBLE) / 1000 + 0.0 AS rain,
        round_even(CAST(sum(qw) AS DOUBLE) / NULLIF(count(qw) * 10, 0), 0) / 100 + 0.0 AS wind,
        count(*) AS hours
    FROM whole GROUP BY city, country, day, k
),
weeks AS (
    SELECT city, country, day,
        round_even(CAST(sum(CAST(round_even(temp * 1000, 0) AS BIGINT)) AS DOUBLE) / NULLIF(count(temp) * 10, 0), 0) / 100 + 0.0 AS week_temp_c
    FROM known_days GROUP BY city, country, day
)
SELECT d.city, d.country, d.record_date, p.temp AS prev_temp_c, p.humidity AS prev_humidity_pct,
    p.rain AS prev_precipitation_mm, p.wind AS prev_wind_kmh, CAST(p.hours AS BIGINT) AS prev_hours,
    w.week_temp_c, d.avg_temp_c AS target_temp_c
FROM mart_daily_weather_summary d
LEFT JOIN known_days p ON p.k = 1 AND p.city = d.city AND p.country IS NOT DISTINCT FROM d.country AND p.day = d.record_date
LEFT JOIN weeks w ON w.city = d.city AND w.country IS NOT DISTINCT FROM d.country AND w.day = d.record_date
