-- Forecast rows against the newest value stored once their hour had begun, by lead time.
WITH forecasts AS (
    SELECT DISTINCT *, recorded_at - INTERVAL 3 HOUR AS begins
    FROM observations
    WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND recorded_at - INTERVAL 3 HOUR > ingested_at
),
pairs AS (
    SELECT CAST(floor((epoch_us(f.begins) - epoch_us(f.ingested_at)) / 3600000000.0) AS INTEGER) AS lead_hours,
        CASE WHEN NOT isnan(f.temperature_c) AND NOT isnan(o.temperature_c) THEN abs(f.temperature_c - o.temperature_c) END AS error,
        CASE WHEN NOT isnan(f.precipitation_mm) AND NOT isnan(o.precipitation_mm) THEN f.precipitation_mm > 0 END AS said,
        CASE WHEN NOT isnan(f.precipitation_mm) AND NOT isnan(o.precipitation_mm) THEN o.precipitation_mm > 0 END AS fell
    FROM forecasts f JOIN latest_observations o ON f.city = o.city AND f.recorded_at = o.recorded_at AND o.ingested_at >= f.begins
)
SELECT lead_hours, count(*) AS forecasts, median(error) AS temp_median_error_c, count(*) FILTER (said AND fell) AS rain_hits,
    count(*) FILTER (NOT said AND fell) AS rain_misses, count(*) FILTER (said AND NOT fell) AS false_alarms
FROM pairs GROUP BY lead_hours
