-- Per year and condition (seven plus 'none'): fact days with it and their trips, zeros included.
WITH years AS (SELECT DISTINCT year FROM ({daily_facts}) AS facts),
per_condition AS (
    SELECT year, condition, count(*) AS days, sum(numtrips) AS trips FROM ({condition_facts}) AS cf GROUP BY 1, 2
)
SELECT y.year, c.condition, CAST(coalesce(p.days, 0) AS BIGINT) AS days, CAST(coalesce(p.trips, 0) AS BIGINT) AS trips
FROM years AS y
CROSS JOIN (VALUES ('fog'), ('rain'), ('snow'), ('hail'), ('thunder'), ('tornado'), ('clear'), ('none')) AS c(condition)
LEFT JOIN per_condition AS p ON p.year = y.year AND p.condition = c.condition
