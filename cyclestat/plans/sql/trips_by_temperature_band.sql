-- Fact days per ten-degree band of mean daily temperature.
SELECT CAST(floor(temp / 10) * 10 AS DOUBLE) AS band, count(*) AS days, CAST(sum(numtrips) AS BIGINT) AS trips,
       CAST(sum(numtrips) AS DOUBLE) / count(*) AS trips_per_day
FROM ({daily_facts}) AS facts
GROUP BY 1
