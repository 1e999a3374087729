-- Typed rides: complete trip records only, repeats kept.
SELECT trip_id, date, month_int AS month, day_int AS day, year_int AS year,
       duration_int AS tripduration, gender, born_int AS birthyear
FROM ({typed_trips}) AS typed
WHERE complete
