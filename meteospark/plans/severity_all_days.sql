-- Every day with flags, score, level (Normal for 0) and the number of known flags.
SELECT city, country, record_date,
    is_heatwave, is_cold_snap, is_heavy_rain, is_extreme_rain, is_high_wind, is_storm_day,
    is_high_humidity, severity_score,
    CASE WHEN severity_score >= 3 THEN 'Warning' WHEN severity_score = 2 THEN 'Watch'
         WHEN severity_score = 1 THEN 'Advisory' WHEN severity_score = 0 THEN 'Normal' END AS severity_level,
    CAST((is_heatwave IS NOT NULL)::INTEGER + (is_cold_snap IS NOT NULL)::INTEGER
        + (is_heavy_rain IS NOT NULL)::INTEGER + (is_extreme_rain IS NOT NULL)::INTEGER
        + (is_high_wind IS NOT NULL)::INTEGER + (is_storm_day IS NOT NULL)::INTEGER
        + (is_high_humidity IS NOT NULL)::INTEGER AS INTEGER) AS flags_known
FROM daily_severity
