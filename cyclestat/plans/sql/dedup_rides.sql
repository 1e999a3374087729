-- Clean rides of the distinct trip records (the twelve trip fields, source file ignored).
SELECT trip_id, date, month_int AS month, day_int AS day, year_int AS year,
       duration_int AS tripduration, gender, born_int AS birthyear
FROM ({typed_distinct_trips}) AS typed
WHERE complete
