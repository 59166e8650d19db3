-- Newest version per (city, recorded_at), NaN as NULL, calendar parts and label.
WITH ranked AS (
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
)
SELECT
    city, country, latitude, longitude,
    CAST(recorded_at AS TIMESTAMP) AS recorded_at,
    CAST(recorded_at AS DATE) AS record_date,
    CAST(hour(recorded_at) AS INTEGER) AS record_hour,
    CAST(isodow(recorded_at) AS INTEGER) AS day_of_week,
    CAST(month(recorded_at) AS INTEGER) AS record_month,
    CAST(year(recorded_at) AS INTEGER) AS record_year,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
    CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm,
    CASE WHEN isnan(wind_speed_kmh) THEN NULL ELSE wind_speed_kmh END AS wind_speed_kmh,
    weather_code,
    CASE
        WHEN weather_code = 0 THEN 'Clear Sky'
        WHEN weather_code BETWEEN 1 AND 3 THEN 'Partly Cloudy'
        WHEN weather_code IN (45, 48) THEN 'Foggy'
        WHEN weather_code BETWEEN 51 AND 67 THEN 'Drizzle / Rain'
        WHEN weather_code BETWEEN 71 AND 77 THEN 'Snow'
        WHEN weather_code BETWEEN 80 AND 82 THEN 'Rain Showers'
        WHEN weather_code BETWEEN 95 AND 99 THEN 'Thunderstorm'
        ELSE 'Unknown'
    END AS weather_description,
    CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM ranked
WHERE version_rank = 1
