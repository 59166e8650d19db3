-- Analytic-store rows rebuilt from the audit store: decimals as doubles, month key added.
SELECT city, country, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
    CAST(recorded_at AS TIMESTAMP) AS recorded_at,
    CAST(temperature_c AS DOUBLE) AS temperature_c, CAST(humidity_pct AS DOUBLE) AS humidity_pct,
    CAST(precipitation_mm AS DOUBLE) AS precipitation_mm, CAST(wind_speed_kmh AS DOUBLE) AS wind_speed_kmh,
    weather_code, CAST(ingested_at AS TIMESTAMP) AS ingested_at,
    CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER) AS year_month
FROM audit_rows
