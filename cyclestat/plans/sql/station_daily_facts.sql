-- Per start station and day: trips and rounded mean duration next to the day's weather.
WITH rides AS (
    SELECT from_station_id, year_int AS year, month_int AS month, day_int AS day, duration_int AS tripduration
    FROM ({typed_trips}) AS typed
    WHERE complete AND year_int IS NOT NULL AND month_int IS NOT NULL AND day_int IS NOT NULL
),
per_day AS (
    SELECT from_station_id, year, month, day, count(tripduration) AS numtrips,
           CAST(floor(avg(tripduration) + 0.5) AS BIGINT) AS avgtrip
    FROM rides GROUP BY from_station_id, year, month, day
)
SELECT p.from_station_id, p.year, p.month, p.day, p.numtrips, p.avgtrip, w.temp, w.rain, w.clear
FROM per_day AS p JOIN ({daily_weather}) AS w ON p.year = w.year AND p.month = w.month AND p.day = w.day
