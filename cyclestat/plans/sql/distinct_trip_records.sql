-- One row per distinct trip record over all thirteen columns (NULL equal to NULL).
SELECT DISTINCT trip_id, starttime, stoptime, bikeid, tripduration, from_station_id, from_station_name,
       to_station_id, to_station_name, usertype, gender, birthyear, source_file
FROM trip_records
