-- Trip ids found in two or more records: copies, distinct contents, distinct files.
WITH with_id AS (
    SELECT * FROM trip_records WHERE trip_id <> ''
),
contents AS (
    SELECT trip_id
    FROM with_id
    GROUP BY trip_id, starttime, stoptime, bikeid, tripduration, from_station_id, from_station_name,
             to_station_id, to_station_name, usertype, gender, birthyear
),
variants AS (
    SELECT trip_id, count(*) AS variants FROM contents GROUP BY trip_id
),
per_id AS (
    SELECT trip_id, count(*) AS copies, count(DISTINCT source_file) AS files FROM with_id GROUP BY trip_id
)
SELECT p.trip_id, p.copies, v.variants, p.files
FROM per_id AS p JOIN variants AS v ON p.trip_id = v.trip_id
WHERE p.copies >= 2
