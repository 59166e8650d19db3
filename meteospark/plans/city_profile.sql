-- All-time profile per (city, country) from mart_daily_weather_summary.
WITH q AS (
    SELECT *,
        CAST(round_even(avg_temp_c * 1000, 0) AS BIGINT) AS qt,
        CAST(round_even(min_temp_c * 1000, 0) AS BIGINT) AS qmin,
        CAST(round_even(max_temp_c * 1000, 0) AS BIGINT) AS qmax,
        CAST(round_even(avg_humidity_pct * 1000, 0) AS BIGINT) AS qh,
        CAST(round_even(total_precipitation_mm * 1000, 0) AS BIGINT) AS qp,
        CAST(round_even(avg_wind_speed_kmh * 1000, 0) AS BIGINT) AS qw,
        CAST(round_even(max_wind_speed_kmh * 1000, 0) AS BIGINT) AS qwmax,
        CAST(round_even(heat_index_approx * 1000, 0) AS BIGINT) AS qhi
    FROM mart_daily_weather_summary
),
labels AS (
    SELECT city, country, dominant_weather, count(*) AS n
    FROM q GROUP BY city, country, dominant_weather
),
dominant AS (
    SELECT city, country,
        first(dominant_weather ORDER BY n DESC, dominant_weather ASC) AS most_frequent_weather
    FROM labels GROUP BY city, country
),
agg AS (
    SELECT city, country,
        min(record_date) AS first_record_date,
        max(record_date) AS last_record_date,
        CAST(count(*) AS BIGINT) AS total_days_observed,
        round_even(CAST(sum(qt) AS DOUBLE) / NULLIF(count(qt) * 10, 0), 0) / 100 + 0.0 AS overall_avg_temp_c,
        min(qmin) AS min_q, max(qmax) AS max_q,
        round_even(CAST(sum(qh) AS DOUBLE) / NULLIF(count(qh) * 10, 0), 0) / 100 + 0.0 AS overall_avg_humidity_pct,
        round_even(CAST(sum(qp) AS DOUBLE) / NULLIF(count(qp), 0), 0) / 1000 + 0.0 AS avg_daily_precipitation_mm,
        CAST(max(qp) AS DOUBLE) / 1000 + 0.0 AS wettest_day_precipitation_mm,
        CAST(count(*) FILTER (WHERE total_precipitation_mm > 0) AS BIGINT) AS rainy_days_count,
        round_even(CAST(sum(qw) AS DOUBLE) / NULLIF(count(qw) * 10, 0), 0) / 100 + 0.0 AS overall_avg_wind_speed_kmh,
        round_even(CAST(max(qwmax) AS DOUBLE) / 10, 0) / 100 + 0.0 AS all_time_max_wind_speed_kmh,
        round_even(CAST(sum(qhi) AS DOUBLE) / NULLIF(count(qhi) * 10, 0), 0) / 100 + 0.0 AS avg_heat_index
    FROM q GROUP BY city, country
)
SELECT a.city, a.country, a.first_record_date, a.last_record_date, a.total_days_observed,
    a.overall_avg_temp_c,
    round_even(CAST(a.min_q AS DOUBLE) / 10, 0) / 100 + 0.0 AS all_time_min_temp_c,
    round_even(CAST(a.max_q AS DOUBLE) / 10, 0) / 100 + 0.0 AS all_time_max_temp_c,
    round_even(CAST(a.max_q - a.min_q AS DOUBLE) / 10, 0) / 100 + 0.0 AS temp_range_c,
    a.overall_avg_humidity_pct, a.avg_daily_precipitation_mm, a.wettest_day_precipitation_mm,
    a.rainy_days_count,
    round_even(CAST(a.rainy_days_count AS DOUBLE) * 1000 / a.total_days_observed, 0) / 10 + 0.0 AS rainy_days_pct,
    a.overall_avg_wind_speed_kmh, a.all_time_max_wind_speed_kmh, d.most_frequent_weather, a.avg_heat_index
FROM agg a JOIN dominant d ON a.city = d.city AND a.country IS NOT DISTINCT FROM d.country
