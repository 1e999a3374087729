-- Trip records missing a required field, with the missing field names in check order.
SELECT source_file, trip_id,
       concat_ws(',',
           CASE WHEN coalesce(trip_id = '', true) THEN 'trip_id' END,
           CASE WHEN coalesce(starttime = '', true) THEN 'starttime' END,
           CASE WHEN coalesce(stoptime = '', true) THEN 'stoptime' END,
           CASE WHEN coalesce(tripduration = '', true) THEN 'tripduration' END,
           CASE WHEN coalesce(gender = '', true) THEN 'gender' END,
           CASE WHEN coalesce(birthyear = '', true) THEN 'birthyear' END) AS missing
FROM trip_records
WHERE NOT coalesce(trip_id <> '' AND starttime <> '' AND stoptime <> '' AND tripduration <> ''
                   AND gender <> '' AND birthyear <> '', false)
