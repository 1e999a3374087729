-- Per year and month: rainy and clear days and their mean trips per day.
SELECT year, month,
       count(*) FILTER (WHERE rain = 1) AS rain_days,
       avg(numtrips) FILTER (WHERE rain = 1) AS rain_trips_per_day,
       count(*) FILTER (WHERE clear = 1) AS clear_days,
       avg(numtrips) FILTER (WHERE clear = 1) AS clear_trips_per_day
FROM ({daily_facts}) AS facts
GROUP BY year, month
