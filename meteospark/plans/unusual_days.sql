-- Days far from the median of the same city's previous 28 days, in median absolute deviations.
WITH measured AS (
    SELECT city, country, record_date, 'avg_temp_c' AS measure, avg_temp_c AS value FROM mart_daily_weather_summary
    UNION ALL
    SELECT city, country, record_date, 'avg_humidity_pct', avg_humidity_pct FROM mart_daily_weather_summary
    UNION ALL
    SELECT city, country, record_date, 'avg_wind_speed_kmh', avg_wind_speed_kmh FROM mart_daily_weather_summary
),
pairs AS (
    SELECT d.city, d.country, d.record_date, d.measure, d.value, list_sort(list(b.value)) AS baseline
    FROM measured d
    JOIN measured b ON b.city = d.city AND b.country IS NOT DISTINCT FROM d.country AND b.measure = d.measure
        AND b.record_date BETWEEN d.record_date - 28 AND d.record_date - 1
    WHERE d.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY d.city, d.country, d.record_date, d.measure, d.value
    HAVING count(*) >= 14
),
typical AS (
    SELECT *, (baseline[(len(baseline) + 1) // 2] + baseline[len(baseline) // 2 + 1]) / 2 AS typical_value FROM pairs
),
distances AS (
    SELECT *, list_sort([abs(x - typical_value) FOR x IN baseline]) AS off FROM typical
),
spreads AS (
    SELECT *, (off[(len(off) + 1) // 2] + off[len(off) // 2 + 1]) / 2 AS spread FROM distances
),
scored AS (
    SELECT *, CAST(0.6745 AS DOUBLE) * (value - typical_value) / spread AS score FROM spreads WHERE spread > 0
)
SELECT city, country, record_date, measure, value, typical_value, spread, score
FROM scored WHERE abs(score) > 3.5
