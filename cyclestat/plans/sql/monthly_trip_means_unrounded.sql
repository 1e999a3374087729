-- Monthly ride means over individual rides of the fact days, without daily rounding.
WITH facts AS ({daily_facts})
SELECT r.month AS key, count(r.tripduration) AS numtrips, avg(r.tripduration) AS avgtrip,
       2015 - avg(r.birthyear) AS avgage
FROM ({clean_rides}) AS r
WHERE EXISTS (SELECT 1 FROM facts AS f WHERE f.year = r.year AND f.month = r.month AND f.day = r.day)
GROUP BY r.month
