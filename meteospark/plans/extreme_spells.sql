-- Unbroken runs of days on which a severity flag is true.
WITH flagged AS (
    SELECT city, country, record_date, flag
    FROM (
        SELECT city, country, record_date, is_heatwave, is_cold_snap, is_heavy_rain, is_extreme_rain, is_high_wind, is_storm_day, is_high_humidity
        FROM daily_severity
    ) UNPIVOT (fired FOR flag IN (is_heatwave, is_cold_snap, is_heavy_rain, is_extreme_rain, is_high_wind, is_storm_day, is_high_humidity))
    WHERE fired
),
starts AS (
    SELECT *, coalesce(record_date - lag(record_date) OVER days, 2) > 1 AS starts
    FROM flagged WINDOW days AS (PARTITION BY city, country, flag ORDER BY record_date)
),
spells AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY city, country, flag ORDER BY record_date) AS spell FROM starts
)
SELECT city, country, flag, min(record_date) AS start_date, max(record_date) AS end_date, count(*) AS days
FROM spells GROUP BY city, country, flag, spell
