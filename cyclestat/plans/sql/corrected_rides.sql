-- Typed rides of each trip's last source file by name, every distinct record once.
WITH kept AS (SELECT * FROM ({typed_trips}) AS typed WHERE complete),
latest AS (SELECT trip_id, max(source_file) AS source_file FROM kept GROUP BY trip_id),
versions AS (
    SELECT DISTINCT k.*
    FROM kept AS k JOIN latest AS l ON k.trip_id = l.trip_id AND k.source_file IS NOT DISTINCT FROM l.source_file
)
SELECT source_file, trip_id, date, month_int AS month, day_int AS day, year_int AS year,
       duration_int AS tripduration, gender, born_int AS birthyear
FROM versions
