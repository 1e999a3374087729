-- The stored month line whose key text is exactly '7'.
SELECT key, month, avgtrip, numtrips, avgage, temp, visibility, windspeed
FROM stored_month_view
WHERE CAST(key AS VARCHAR) = '7'
