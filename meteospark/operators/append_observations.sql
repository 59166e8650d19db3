-- The analytic store after appending the parsed batch: every stored and every batch row.
SELECT *, CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER) AS year_month
FROM (
    SELECT city, country, latitude, longitude, CAST(recorded_at AS TIMESTAMP) AS recorded_at, temperature_c,
        humidity_pct, precipitation_mm, wind_speed_kmh, weather_code, CAST(ingested_at AS TIMESTAMP) AS ingested_at
    FROM observations
    UNION ALL
    SELECT city, country, latitude, longitude, recorded_at, temperature_c, humidity_pct, precipitation_mm,
        wind_speed_kmh, weather_code, ingested_at
    FROM parsed_rows
) appended
