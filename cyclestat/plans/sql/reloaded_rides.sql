-- Clean rides as they read back from the text export: empty text values become NULL.
SELECT nullif(trip_id, '') AS trip_id, nullif(date, '') AS date, month_int AS month, day_int AS day,
       year_int AS year, duration_int AS tripduration, nullif(gender, '') AS gender, born_int AS birthyear
FROM ({typed_trips}) AS typed
WHERE complete
