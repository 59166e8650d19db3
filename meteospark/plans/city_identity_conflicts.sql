-- Cities whose stored rows disagree on country or position, or configured more than once.
WITH ids AS (
    SELECT DISTINCT city, country, latitude, longitude FROM observations WHERE city IS NOT NULL
),
per_city AS (
    SELECT city, count(DISTINCT country) AS countries,
        count(DISTINCT (latitude, longitude)) AS positions, count(*) AS identities
    FROM ids GROUP BY city
),
configured AS (
    SELECT city, count(*) AS configured_rows FROM locations WHERE city IS NOT NULL GROUP BY city
)
SELECT coalesce(p.city, c.city) AS city,
    CAST(coalesce(p.countries, 0) AS BIGINT) AS countries,
    CAST(coalesce(p.positions, 0) AS BIGINT) AS positions,
    CAST(coalesce(c.configured_rows, 0) AS BIGINT) AS configured_rows
FROM per_city p FULL OUTER JOIN configured c ON p.city = c.city
WHERE coalesce(p.identities, 0) > 1 OR coalesce(c.configured_rows, 0) > 1
