-- ISO-week trends per city from mart_daily_weather_summary, with row-based windows.
WITH q AS (
    SELECT *,
        CAST(date_trunc('week', record_date) AS DATE) AS week_start_date,
        CAST(round_even(avg_temp_c * 1000, 0) AS BIGINT) AS qt,
        CAST(round_even(min_temp_c * 1000, 0) AS BIGINT) AS qmin,
        CAST(round_even(max_temp_c * 1000, 0) AS BIGINT) AS qmax,
        CAST(round_even(total_precipitation_mm * 1000, 0) AS BIGINT) AS qp,
        CAST(round_even(avg_wind_speed_kmh * 1000, 0) AS BIGINT) AS qw,
        CAST(round_even(avg_humidity_pct * 1000, 0) AS BIGINT) AS qh
    FROM mart_daily_weather_summary
),
labels AS (
    SELECT city, country, week_start_date, dominant_weather, count(*) AS n
    FROM q GROUP BY city, country, week_start_date, dominant_weather
),
dominant AS (
    SELECT city, country, week_start_date,
        first(dominant_weather ORDER BY n DESC, dominant_weather ASC) AS dominant_weather
    FROM labels GROUP BY city, country, week_start_date
),
agg AS (
    SELECT city, country, week_start_date,
        round_even(CAST(sum(qt) AS DOUBLE) / NULLIF(count(qt) * 10, 0), 0) / 100 + 0.0 AS avg_temp_c,
        round_even(CAST(min(qmin) AS DOUBLE) / 10, 0) / 100 + 0.0 AS min_temp_c,
        round_even(CAST(max(qmax) AS DOUBLE) / 10, 0) / 100 + 0.0 AS max_temp_c,
        CAST(sum(qp) AS DOUBLE) / 1000 + 0.0 AS total_precipitation_mm,
        CAST(count(*) FILTER (WHERE total_precipitation_mm > 0) AS BIGINT) AS rainy_days,
        round_even(CAST(sum(qw) AS DOUBLE) / NULLIF(count(qw) * 10, 0), 0) / 100 + 0.0 AS avg_wind_speed_kmh,
        round_even(CAST(sum(qh) AS DOUBLE) / NULLIF(count(qh) * 10, 0), 0) / 100 + 0.0 AS avg_humidity_pct,
        CAST(count(*) AS BIGINT) AS days_in_week
    FROM q GROUP BY city, country, week_start_date
),
weekly AS (
    SELECT a.*, d.dominant_weather,
        CAST(round_even(a.avg_temp_c * 1000, 0) AS BIGINT) AS wt,
        CAST(round_even(a.total_precipitation_mm * 1000, 0) AS BIGINT) AS wp
    FROM agg a JOIN dominant d
      ON a.city = d.city AND a.country IS NOT DISTINCT FROM d.country AND a.week_start_date = d.week_start_date
)
SELECT city, country,
    CAST(isoyear(week_start_date) AS INTEGER) AS iso_year,
    CAST(week(week_start_date) AS INTEGER) AS iso_week,
    week_start_date, avg_temp_c, min_temp_c, max_temp_c, total_precipitation_mm, rainy_days,
    avg_wind_speed_kmh, avg_humidity_pct, dominant_weather, days_in_week,
    round_even(CAST(wt - lag(wt) OVER w AS DOUBLE) / 10, 0) / 100 + 0.0 AS wow_temp_delta_c,
    CAST(wp - lag(wp) OVER w AS DOUBLE) / 1000 + 0.0 AS wow_precipitation_delta_mm,
    round_even(CAST(sum(wt) OVER r AS DOUBLE) / NULLIF(count(wt) OVER r * 10, 0), 0) / 100 + 0.0
        AS rolling_4w_avg_temp_c
FROM weekly
WINDOW w AS (PARTITION BY city ORDER BY week_start_date, country),
       r AS (PARTITION BY city ORDER BY week_start_date, country ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
