-- Days with a score above 0 when a flag on a NULL value counts as false.
WITH f AS (
    SELECT city, country, record_date,
        coalesce(is_heatwave, false) AS is_heatwave,
        coalesce(is_cold_snap, false) AS is_cold_snap,
        coalesce(is_heavy_rain, false) AS is_heavy_rain,
        coalesce(is_extreme_rain, false) AS is_extreme_rain,
        coalesce(is_high_wind, false) AS is_high_wind,
        coalesce(is_storm_day, false) AS is_storm_day,
        coalesce(is_high_humidity, false) AS is_high_humidity
    FROM daily_severity
),
s AS (
    SELECT *, CAST(is_heatwave::INTEGER + is_cold_snap::INTEGER + is_heavy_rain::INTEGER
        + is_extreme_rain::INTEGER + is_high_wind::INTEGER + is_storm_day::INTEGER
        + is_high_humidity::INTEGER AS INTEGER) AS severity_score
    FROM f
)
SELECT *,
    CASE WHEN severity_score >= 3 THEN 'Warning' WHEN severity_score = 2 THEN 'Watch'
         WHEN severity_score = 1 THEN 'Advisory' END AS severity_level
FROM s WHERE severity_score > 0
