-- Per month number, all years merged: trip-weighted duration and age, trips, day-averaged weather.
WITH per_month AS (
    SELECT month AS key,
           sum(CAST(avgtrip AS HUGEINT) * numtrips) AS trip_time,
           sum(numtrips) AS trips,
           sum(CAST(avgage AS HUGEINT) * numtrips) AS age_years,
           avg(temp) AS temp, avg(visibility) AS visibility, avg(windspeed) AS windspeed
    FROM ({daily_facts}) AS facts
    GROUP BY month
)
SELECT p.key, n.name AS month,
       CAST(p.trip_time // nullif(p.trips, 0) AS BIGINT) AS avgtrip,
       CAST(p.trips AS BIGINT) AS numtrips,
       CAST(p.age_years // nullif(p.trips, 0) AS BIGINT) AS avgage,
       p.temp, p.visibility, p.windspeed
FROM per_month AS p LEFT JOIN ({month_names}) AS n ON p.key = n.number
