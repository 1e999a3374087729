WITH trips AS (SELECT start_time, stop_time FROM ({timed_rides}) WHERE stop_time > start_time),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', start_time), stop_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM trips),
changes AS (
  SELECT moment, sum(change) AS change FROM (
    SELECT start_time AS moment, 1 AS change FROM trips UNION ALL SELECT stop_time, -1 FROM trips UNION ALL SELECT hour_start, 0 FROM hours)
  GROUP BY moment),
levels AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS under_way FROM changes)
SELECT date_trunc('hour', moment) AS hour_start, CAST(max(under_way) AS BIGINT) AS most_out, arg_min(moment, (-under_way, moment)) AS reached_at
FROM levels GROUP BY 1 HAVING max(under_way) > 0
