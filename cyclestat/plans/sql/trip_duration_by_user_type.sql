-- Per year, condition and user type: timed trips on days with the condition and their rounded mean duration.
-- Trips need an id, start, stop and duration only, so customers are included.
WITH rides AS (
    SELECT year_int AS year, month_int AS month, day_int AS day, usertype, duration_int AS tripduration
    FROM ({typed_trips}) AS typed
    WHERE trip_id <> '' AND starttime <> '' AND stoptime <> '' AND tripduration <> ''
),
facts AS ({condition_facts})
SELECT f.year, f.condition, r.usertype,
       count(r.tripduration) AS trips,
       CAST(floor(avg(r.tripduration) + 0.5) AS BIGINT) AS avgtrip
FROM rides AS r
JOIN facts AS f ON r.year = f.year AND r.month = f.month AND r.day = f.day
WHERE f.condition <> 'none'
GROUP BY f.year, f.condition, r.usertype
