-- Flags and score for every day of mart_daily_weather_summary (before any filter).
SELECT *,
    CAST(CAST(is_heatwave AS INTEGER) + CAST(is_cold_snap AS INTEGER) + CAST(is_heavy_rain AS INTEGER)
        + CAST(is_extreme_rain AS INTEGER) + CAST(is_high_wind AS INTEGER)
        + CAST(is_storm_day AS INTEGER) + CAST(is_high_humidity AS INTEGER) AS INTEGER) AS severity_score
FROM (
    SELECT *,
        max_temp_c > 35 AS is_heatwave,
        min_temp_c < 10 AS is_cold_snap,
        total_precipitation_mm > 20 AS is_heavy_rain,
        total_precipitation_mm > 50 AS is_extreme_rain,
        avg_wind_speed_kmh > 40 AS is_high_wind,
        dominant_weather = 'Thunderstorm' AS is_storm_day,
        avg_humidity_pct > 85 AS is_high_humidity
    FROM mart_daily_weather_summary
) flagged
