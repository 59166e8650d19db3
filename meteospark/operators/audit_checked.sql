-- Parsed rows with audit-typed values (half away from zero on the shortest text form) and
-- the first refusal reason and column, if any.
WITH typed AS (
    SELECT *,
        TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(9, 6)) AS lat_d,
        TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(9, 6)) AS lon_d,
        TRY_CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(5, 2)) AS temp_d,
        TRY_CAST(CAST(humidity_pct AS VARCHAR) AS DECIMAL(5, 2)) AS hum_d,
        TRY_CAST(CAST(precipitation_mm AS VARCHAR) AS DECIMAL(7, 3)) AS prec_d,
        TRY_CAST(CAST(wind_speed_kmh AS VARCHAR) AS DECIMAL(7, 3)) AS wind_d
    FROM parsed_rows
)
SELECT *,
    CASE
        WHEN city IS NULL OR country IS NULL OR recorded_at IS NULL THEN 'missing_key'
        WHEN length(city) > 100 OR length(country) > 100 THEN 'name_too_long'
        WHEN (latitude IS NOT NULL AND lat_d IS NULL) OR (longitude IS NOT NULL AND lon_d IS NULL)
            OR (temperature_c IS NOT NULL AND temp_d IS NULL) OR (humidity_pct IS NOT NULL AND hum_d IS NULL)
            OR (precipitation_mm IS NOT NULL AND prec_d IS NULL) OR (wind_speed_kmh IS NOT NULL AND wind_d IS NULL)
            THEN 'out_of_range'
    END AS reason,
    CASE
        WHEN city IS NULL THEN 'city'
        WHEN country IS NULL THEN 'country'
        WHEN recorded_at IS NULL THEN 'recorded_at'
        WHEN length(city) > 100 THEN 'city'
        WHEN length(country) > 100 THEN 'country'
        WHEN latitude IS NOT NULL AND lat_d IS NULL THEN 'latitude'
        WHEN longitude IS NOT NULL AND lon_d IS NULL THEN 'longitude'
        WHEN temperature_c IS NOT NULL AND temp_d IS NULL THEN 'temperature_c'
        WHEN humidity_pct IS NOT NULL AND hum_d IS NULL THEN 'humidity_pct'
        WHEN precipitation_mm IS NOT NULL AND prec_d IS NULL THEN 'precipitation_mm'
        WHEN wind_speed_kmh IS NOT NULL AND wind_d IS NULL THEN 'wind_speed_kmh'
    END AS "column"
FROM typed
