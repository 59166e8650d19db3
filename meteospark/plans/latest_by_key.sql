-- Newest version of every (city, recorded_at), whole row as stored.
SELECT city, country, latitude, longitude, recorded_at, temperature_c, humidity_pct,
    precipitation_mm, wind_speed_kmh, weather_code, ingested_at
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY city, recorded_at
            ORDER BY ingested_at DESC NULLS LAST,
                temperature_c ASC NULLS LAST, humidity_pct ASC NULLS LAST,
                precipitation_mm ASC NULLS LAST, wind_speed_kmh ASC NULLS LAST,
                weather_code ASC NULLS LAST, country ASC NULLS LAST,
                latitude ASC NULLS LAST, longitude ASC NULLS LAST
        ) AS version_rank
    FROM observations
    WHERE city IS NOT NULL AND recorded_at IS NOT NULL
) ranked
WHERE version_rank = 1
