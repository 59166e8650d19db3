-- First 10 daily rows by city, newest date first.
SELECT city, record_date, avg_temp_c, total_precipitation_mm, dominant_weather
FROM mart_daily_weather_summary
ORDER BY city ASC, record_date DESC, country ASC
LIMIT 10
