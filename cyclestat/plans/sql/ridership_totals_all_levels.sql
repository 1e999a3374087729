WITH rides AS (SELECT *, year(start_time) AS y, month(start_time) AS m, day(start_time) AS d FROM ({timed_rides}))
SELECT CASE WHEN grouping(d) = 0 THEN 'day' WHEN grouping(m) = 0 THEN 'month' WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS level,
  grouping(usertype) = 0 AS by_usertype, y, m, d, usertype, count(*) AS trips, count(DISTINCT bikeid) AS bikes
FROM rides
GROUP BY GROUPING SETS ((y, m, d), (y, m, d, usertype), (y, m), (y, m, usertype), (y), (y, usertype), (), (usertype))
HAVING count(*) > 0
