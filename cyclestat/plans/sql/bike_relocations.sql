SELECT bikeid, trip_id, left_at, left_time, from_station_id AS found_at, start_time AS found_time
FROM (SELECT *, lag(to_station_id) OVER trips AS left_at, lag(stop_time) OVER trips AS left_time FROM ({timed_rides})
      WINDOW trips AS (PARTITION BY bikeid ORDER BY start_time, stop_time, trip_id NULLS FIRST, from_station_id NULLS FIRST, to_station_id NULLS FIRST))
WHERE from_station_id <> left_at AND from_station_id <> '' AND left_at <> '' AND left_time <= start_time
