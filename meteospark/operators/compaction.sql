-- The analytic store after compaction: newest version per key, unkeyed rows kept as stored.
SELECT *, CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER) AS year_month
FROM latest_observations
UNION ALL
SELECT city, country, latitude, longitude, CAST(recorded_at AS TIMESTAMP), temperature_c, humidity_pct,
    precipitation_mm, wind_speed_kmh, weather_code, CAST(ingested_at AS TIMESTAMP),
    CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER)
FROM observations
WHERE city IS NULL OR recorded_at IS NULL
