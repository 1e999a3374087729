-- Per year: trip-weighted mean duration and trips on days of each condition, keyed 1.
WITH years AS (
    SELECT DISTINCT year FROM ({daily_facts}) AS facts
),
per_condition AS (
    SELECT year, condition, sum(numtrips) AS trips, sum(CAST(avgtrip AS HUGEINT) * numtrips) AS trip_time
    FROM ({condition_facts}) AS cf
    GROUP BY year, condition
),
cell AS (
    SELECT y.year, c.condition,
           CAST(coalesce(p.trips, 0) AS BIGINT) AS total,
           CAST(p.trip_time // nullif(p.trips, 0) AS BIGINT) AS mean
    FROM years AS y
    CROSS JOIN (VALUES ('fog'), ('rain'), ('snow'), ('hail'), ('thunder'), ('tornado'), ('clear')) AS c(condition)
    LEFT JOIN per_condition AS p ON p.year = y.year AND p.condition = c.condition
)
SELECT year, 1 AS key,
       max(mean) FILTER (WHERE condition = 'fog') AS avgfog, max(total) FILTER (WHERE condition = 'fog') AS totalfog,
       max(mean) FILTER (WHERE condition = 'rain') AS avgrain, max(total) FILTER (WHERE condition = 'rain') AS totalrain,
       max(mean) FILTER (WHERE condition = 'snow') AS avgsnow, max(total) FILTER (WHERE condition = 'snow') AS totalsnow,
       max(mean) FILTER (WHERE condition = 'hail') AS avghail, max(total) FILTER (WHERE condition = 'hail') AS totalhail,
       max(mean) FILTER (WHERE condition = 'thunder') AS avgthunder,
       max(total) FILTER (WHERE condition = 'thunder') AS totalthunder,
       max(mean) FILTER (WHERE condition = 'tornado') AS avgtornado,
       max(total) FILTER (WHERE condition = 'tornado') AS totaltornado,
       max(mean) FILTER (WHERE condition = 'clear') AS avgclear, max(total) FILTER (WHERE condition = 'clear') AS totalclear
FROM cell
GROUP BY year
