-- City-days with fewer than 24 hourly rows, marking each city's first and last day.
SELECT city, country, record_date, hourly_records_count,
    CAST(24 - hourly_records_count AS BIGINT) AS missing_hours, first_day, last_day
FROM (
    SELECT *,
        record_date = min(record_date) OVER (PARTITION BY city) AS first_day,
        record_date = max(record_date) OVER (PARTITION BY city) AS last_day
    FROM mart_daily_weather_summary
) d
WHERE hourly_records_count < 24
