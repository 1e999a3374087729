-- Per year and condition: trips and trip-weighted mean rider age.
WITH years AS (SELECT DISTINCT year FROM ({daily_facts}) AS facts),
per_condition AS (
    SELECT year, condition, sum(numtrips) AS trips, sum(CAST(avgage AS HUGEINT) * numtrips) AS age_years
    FROM ({condition_facts}) AS cf GROUP BY 1, 2
)
SELECT y.year, c.condition, CAST(coalesce(p.trips, 0) AS BIGINT) AS trips,
       CAST(p.age_years // nullif(p.trips, 0) AS BIGINT) AS avgage
FROM years AS y
CROSS JOIN (VALUES ('fog'), ('rain'), ('snow'), ('hail'), ('thunder'), ('tornado'), ('clear')) AS c(condition)
LEFT JOIN per_condition AS p ON p.year = y.year AND p.condition = c.condition
