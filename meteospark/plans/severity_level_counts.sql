-- Extreme days per (city, country, level) and the days each flag fired.
SELECT city, country, severity_level, CAST(count(*) AS BIGINT) AS days,
    CAST(count(*) FILTER (WHERE is_heatwave) AS BIGINT) AS heatwave_days,
    CAST(count(*) FILTER (WHERE is_cold_snap) AS BIGINT) AS cold_snap_days,
    CAST(count(*) FILTER (WHERE is_heavy_rain) AS BIGINT) AS heavy_rain_days,
    CAST(count(*) FILTER (WHERE is_extreme_rain) AS BIGINT) AS extreme_rain_days,
    CAST(count(*) FILTER (WHERE is_high_wind) AS BIGINT) AS high_wind_days,
    CAST(count(*) FILTER (WHERE is_storm_day) AS BIGINT) AS storm_days,
    CAST(count(*) FILTER (WHERE is_high_humidity) AS BIGINT) AS humid_days
FROM extreme_events
GROUP BY city, country, severity_level
