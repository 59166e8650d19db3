-- Daily summary per (city, country, record_date) from stg_weather.
-- Measurements are quantised to thousandths; means and sums are exact, then rounded
-- half to even.  The dominant label breaks ties alphabetically.
WITH q AS (
    SELECT city, country, record_date, weather_description,
        CAST(round_even(temperature_c * 1000, 0) AS BIGINT) AS qt,
        CAST(round_even(humidity_pct * 1000, 0) AS BIGINT) AS qh,
        CAST(round_even(precipitation_mm * 1000, 0) AS BIGINT) AS qp,
        CAST(round_even(wind_speed_kmh * 1000, 0) AS BIGINT) AS qw
    FROM stg_weather
),
labels AS (
    SELECT city, country, record_date, weather_description, count(*) AS n
    FROM q GROUP BY city, country, record_date, weather_description
),
dominant AS (
    SELECT city, country, record_date,
        first(weather_description ORDER BY n DESC, weather_description ASC) AS dominant_weather
    FROM labels GROUP BY city, country, record_date
),
agg AS (
    SELECT city, country, record_date,
        round_even(CAST(sum(qt) AS DOUBLE) / NULLIF(count(qt) * 10, 0), 0) / 100 + 0.0 AS avg_temp_c,
        round_even(CAST(min(qt) AS DOUBLE) / 10, 0) / 100 + 0.0 AS min_temp_c,
        round_even(CAST(max(qt) AS DOUBLE) / 10, 0) / 100 + 0.0 AS max_temp_c,
        round_even(CAST(sum(qh) AS DOUBLE) / NULLIF(count(qh) * 10, 0), 0) / 100 + 0.0 AS avg_humidity_pct,
        CAST(sum(qp) AS DOUBLE) / 1000 + 0.0 AS total_precipitation_mm,
        round_even(CAST(sum(qw) AS DOUBLE) / NULLIF(count(qw) * 10, 0), 0) / 100 + 0.0 AS avg_wind_speed_kmh,
        round_even(CAST(max(qw) AS DOUBLE) / 10, 0) / 100 + 0.0 AS max_wind_speed_kmh,
        CAST(count(*) AS BIGINT) AS hourly_records_count
    FROM q GROUP BY city, country, record_date
)
SELECT a.city, a.country, a.record_date,
    CAST(month(a.record_date) AS INTEGER) AS record_month,
    CAST(year(a.record_date) AS INTEGER) AS record_year,
    CAST(isodow(a.record_date) AS INTEGER) AS day_of_week,
    a.avg_temp_c, a.min_temp_c, a.max_temp_c, a.avg_humidity_pct, a.total_precipitation_mm,
    a.avg_wind_speed_kmh, a.max_wind_speed_kmh, d.dominant_weather, a.hourly_records_count,
    round_even(
        (a.avg_temp_c + CAST(0.33 AS DOUBLE) * (a.avg_humidity_pct / CAST(100.0 AS DOUBLE)) * CAST(6.105 AS DOUBLE)
            * exp(CAST(17.27 AS DOUBLE) * a.avg_temp_c / (CAST(237.7 AS DOUBLE) + a.avg_temp_c))
            - CAST(4.0 AS DOUBLE)) * 100, 0) / 100 + 0.0 AS heat_index_approx
FROM agg a
JOIN dominant d
  ON a.city = d.city AND a.country IS NOT DISTINCT FROM d.country AND a.record_date = d.record_date
