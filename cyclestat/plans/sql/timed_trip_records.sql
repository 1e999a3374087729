-- Trip records with readable times; a text is read by the two layouts that may match it.
SELECT r.trip_id, r.bikeid, t.start_time, t.stop_time, r.from_station_id, r.to_station_id, r.usertype, r.source_file
FROM trip_records r, LATERAL (
  SELECT
    CASE WHEN regexp_full_match(r.starttime, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( [AP]M)?')
      THEN try_strptime(r.starttime, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
        '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %I:%M:%S %p']) END AS start_time,
    CASE WHEN regexp_full_match(r.stoptime, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( [AP]M)?')
      THEN try_strptime(r.stoptime, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
        '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %I:%M:%S %p']) END AS stop_time) t
WHERE r.trip_id <> '' AND r.bikeid <> '' AND t.stop_time >= t.start_time
