-- Ride measures per start day of the clean rides (NULL date parts group together).
SELECT
    year_int AS year, month_int AS month, day_int AS day,
    CAST(floor(avg(duration_int) + 0.5) AS BIGINT) AS avgtrip,
    count(duration_int) AS numtrips,
    2015 - CAST(floor(avg(born_int) + 0.5) AS BIGINT) AS avgage
FROM ({typed_trips}) AS typed
WHERE complete
GROUP BY year_int, month_int, day_int
