-- Per station and year: distinct (month, day) with readings (NULL parts a value) and readings.
WITH days AS (
    SELECT station, year, month, day, count(*) AS n FROM weather_readings GROUP BY station, year, month, day
)
SELECT station, year, count(*) AS days, CAST(sum(n) AS BIGINT) AS readings FROM days GROUP BY station, year
