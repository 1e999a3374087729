-- The month store after publishing the fresh view: new rows plus stored rows of other keys.
WITH new AS ({monthly_view})
SELECT * FROM new
UNION ALL
SELECT key, month, avgtrip, numtrips, avgage, temp, visibility, windspeed FROM stored_month_view
WHERE key NOT IN (SELECT key FROM new)
