-- A departure after which the station's next one, or the latest of all stations, is more than a day away.
SELECT from_station_id, start_time AS silent_since, resumed_at
FROM (SELECT from_station_id, start_time, lead(start_time) OVER (PARTITION BY from_station_id ORDER BY start_time) AS resumed_at,
             max(start_time) OVER () AS latest
      FROM (SELECT DISTINCT from_station_id, {readable_time} AS start_time FROM trip_records WHERE from_station_id <> '')
      WHERE start_time IS NOT NULL)
WHERE coalesce(resumed_at, latest) > start_time + INTERVAL 24 HOURS
