-- Days with a severity score above 0; a NULL score is dropped.
SELECT city, country, record_date, avg_temp_c, max_temp_c, min_temp_c, total_precipitation_mm,
    avg_wind_speed_kmh, max_wind_speed_kmh, avg_humidity_pct, dominant_weather, heat_index_approx,
    is_heatwave, is_cold_snap, is_heavy_rain, is_extreme_rain, is_high_wind, is_storm_day,
    is_high_humidity, severity_score,
    CASE WHEN severity_score >= 3 THEN 'Warning' WHEN severity_score = 2 THEN 'Watch'
         WHEN severity_score = 1 THEN 'Advisory' END AS severity_level
FROM daily_severity
WHERE severity_score > 0
