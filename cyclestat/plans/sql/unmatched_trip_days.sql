-- Ride groups and days that the daily join drops, with the trips lost on each.
WITH r AS ({daily_rides}), w AS ({daily_weather})
SELECT year, month, day, 'no_date' AS side, numtrips FROM r
WHERE year IS NULL OR month IS NULL OR day IS NULL
UNION ALL
SELECT r.year, r.month, r.day, 'rides_only', r.numtrips FROM r
WHERE r.year IS NOT NULL AND r.month IS NOT NULL AND r.day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM w WHERE w.year = r.year AND w.month = r.month AND w.day = r.day)
UNION ALL
SELECT w.year, w.month, w.day, 'weather_only', CAST(NULL AS BIGINT) FROM w
WHERE w.year IS NOT NULL AND w.month IS NOT NULL AND w.day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE w.year = r.year AND w.month = r.month AND w.day = r.day)
