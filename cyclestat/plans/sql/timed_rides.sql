SELECT DISTINCT trip_id, bikeid, start_time, stop_time, from_station_id, to_station_id, usertype
FROM (SELECT *, max(source_file) OVER (PARTITION BY trip_id) AS latest FROM ({timed_trip_records}))
WHERE source_file = latest
