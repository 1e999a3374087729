WITH ends AS (
  SELECT from_station_id AS station_id, start_time AS moment, 1 AS departure, 0 AS arrival FROM ({timed_rides})
  UNION ALL SELECT to_station_id, stop_time, 0, 1 FROM ({timed_rides})),
balances AS (
  SELECT *, CAST(moment AS DATE) AS day,
    sum(arrival - departure) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
  FROM ends WHERE station_id <> '')
SELECT station_id, day, CAST(sum(departure) AS BIGINT), CAST(sum(arrival) AS BIGINT),
  CAST(greatest(-min(balance), 0) AS BIGINT), CAST(greatest(max(balance), 0) AS BIGINT)
FROM balances GROUP BY station_id, day
