-- The 22 declared checks over staging and the four marts, with pass/fail.
WITH checks AS (
SELECT 'stg_weather' AS table_name, 'not_null' AS check_name, 'city' AS columns,
    CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS failures FROM stg_weather
UNION ALL
SELECT 'stg_weather' AS table_name, 'not_null' AS check_name, 'recorded_at' AS columns,
    CAST(count(*) FILTER (WHERE recorded_at IS NULL) AS BIGINT) AS failures FROM stg_weather
UNION ALL
SELECT 'stg_weather' AS table_name, 'not_null' AS check_name, 'weather_description' AS columns,
    CAST(count(*) FILTER (WHERE weather_description IS NULL) AS BIGINT) AS failures FROM stg_weather
UNION ALL
SELECT 'mart_daily_weather_summary' AS table_name, 'not_null' AS check_name, 'city' AS columns,
    CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS failures FROM mart_daily_weather_summary
UNION ALL
SELECT 'mart_daily_weather_summary' AS table_name, 'not_null' AS check_name, 'record_date' AS columns,
    CAST(count(*) FILTER (WHERE record_date IS NULL) AS BIGINT) AS failures FROM mart_daily_weather_summary
UNION ALL
SELECT 'mart_daily_weather_summary' AS table_name, 'not_null' AS check_name, 'avg_temp_c' AS columns,
    CAST(count(*) FILTER (WHERE avg_temp_c IS NULL) AS BIGINT) AS failures FROM mart_daily_weather_summary
UNION ALL
SELECT 'mart_daily_weather_summary' AS table_name, 'not_null' AS check_name, 'hourly_records_count' AS columns,
    CAST(count(*) FILTER (WHERE hourly_records_count IS NULL) AS BIGINT) AS failures FROM mart_daily_weather_summary
UNION ALL
SELECT 'mart_city_weather_profile' AS table_name, 'not_null' AS check_name, 'city' AS columns,
    CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS failures FROM city_profile
UNION ALL
SELECT 'mart_city_weather_profile' AS table_name, 'not_null' AS check_name, 'country' AS columns,
    CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS failures FROM city_profile
UNION ALL
SELECT 'mart_city_weather_profile' AS table_name, 'not_null' AS check_name, 'overall_avg_temp_c' AS columns,
    CAST(count(*) FILTER (WHERE overall_avg_temp_c IS NULL) AS BIGINT) AS failures FROM city_profile
UNION ALL
SELECT 'mart_extreme_weather_events' AS table_name, 'not_null' AS check_name, 'city' AS columns,
    CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS failures FROM extreme_events
UNION ALL
SELECT 'mart_extreme_weather_events' AS table_name, 'not_null' AS check_name, 'record_date' AS columns,
    CAST(count(*) FILTER (WHERE record_date IS NULL) AS BIGINT) AS failures FROM extreme_events
UNION ALL
SELECT 'mart_extreme_weather_events' AS table_name, 'not_null' AS check_name, 'severity_score' AS columns,
    CAST(count(*) FILTER (WHERE severity_score IS NULL) AS BIGINT) AS failures FROM extreme_events
UNION ALL
SELECT 'mart_extreme_weather_events' AS table_name, 'not_null' AS check_name, 'severity_level' AS columns,
    CAST(count(*) FILTER (WHERE severity_level IS NULL) AS BIGINT) AS failures FROM extreme_events
UNION ALL
SELECT 'mart_weekly_weather_trends' AS table_name, 'not_null' AS check_name, 'city' AS columns,
    CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS failures FROM weekly_trends
UNION ALL
SELECT 'mart_weekly_weather_trends' AS table_name, 'not_null' AS check_name, 'week_start_date' AS columns,
    CAST(count(*) FILTER (WHERE week_start_date IS NULL) AS BIGINT) AS failures FROM weekly_trends
UNION ALL
SELECT 'mart_weekly_weather_trends' AS table_name, 'not_null' AS check_name, 'avg_temp_c' AS columns,
    CAST(count(*) FILTER (WHERE avg_temp_c IS NULL) AS BIGINT) AS failures FROM weekly_trends
UNION ALL
SELECT 'stg_weather', 'accepted_values', 'weather_description',
    CAST(count(DISTINCT weather_description) FILTER (WHERE weather_description NOT IN ('Clear Sky', 'Drizzle / Rain', 'Foggy', 'Partly Cloudy', 'Rain Showers', 'Snow', 'Thunderstorm', 'Unknown')) AS BIGINT) FROM stg_weather
UNION ALL
SELECT 'mart_extreme_weather_events', 'accepted_values', 'severity_level',
    CAST(count(DISTINCT severity_level) FILTER (WHERE severity_level NOT IN ('Advisory', 'Watch', 'Warning')) AS BIGINT) FROM extreme_events
UNION ALL
SELECT 'mart_daily_weather_summary', 'unique_combination', 'city,record_date',
    CAST(count(*) AS BIGINT) FROM (SELECT city, record_date FROM mart_daily_weather_summary GROUP BY city, record_date HAVING count(*) > 1) dup
UNION ALL
SELECT 'mart_city_weather_profile', 'unique_combination', 'city,country',
    CAST(count(*) AS BIGINT) FROM (SELECT city, country FROM city_profile GROUP BY city, country HAVING count(*) > 1) dup
UNION ALL
SELECT 'mart_weekly_weather_trends', 'unique_combination', 'city,week_start_date',
    CAST(count(*) AS BIGINT) FROM (SELECT city, week_start_date FROM weekly_trends GROUP BY city, week_start_date HAVING count(*) > 1) dup
)
SELECT table_name, check_name, columns, failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
