-- Hours whose first audit value differs from the newest analytic version (audit types).
-- Doubles convert through their shortest text form, rounding half away from zero.
WITH latest AS (
    SELECT city, recorded_at, ingested_at,
        TRY_CAST(CAST(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS VARCHAR) AS DECIMAL(5, 2)) AS t,
        TRY_CAST(CAST(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS VARCHAR) AS DECIMAL(5, 2)) AS h,
        TRY_CAST(CAST(CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS VARCHAR) AS DECIMAL(7, 3)) AS p,
        TRY_CAST(CAST(CASE WHEN isnan(wind_speed_kmh) THEN NULL ELSE wind_speed_kmh END AS VARCHAR) AS DECIMAL(7, 3)) AS w,
        weather_code AS c
    FROM latest_observations
),
cmp AS (
    SELECT a.city, CAST(a.recorded_at AS TIMESTAMP) AS recorded_at,
        CAST(a.ingested_at AS TIMESTAMP) AS audit_ingested_at,
        CAST(l.ingested_at AS TIMESTAMP) AS latest_ingested_at,
        CAST((a.temperature_c IS DISTINCT FROM l.t)::INTEGER + (a.humidity_pct IS DISTINCT FROM l.h)::INTEGER
            + (a.precipitation_mm IS DISTINCT FROM l.p)::INTEGER + (a.wind_speed_kmh IS DISTINCT FROM l.w)::INTEGER
            + (a.weather_code IS DISTINCT FROM l.c)::INTEGER AS INTEGER) AS changed_columns,
        CAST(l.t - a.temperature_c AS DOUBLE) AS temperature_change_c
    FROM audit_rows a JOIN latest l ON a.city = l.city AND a.recorded_at = l.recorded_at
)
SELECT * FROM cmp WHERE changed_columns > 0
