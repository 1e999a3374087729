-- The weather store after publishing the 2014 condition line under key 1.
WITH line AS (SELECT * EXCLUDE (year) FROM ({weather_view}) AS v WHERE year = 2014)
SELECT * FROM line
UNION ALL
SELECT * FROM stored_weather_view
WHERE key <> 1 OR NOT EXISTS (SELECT 1 FROM line)
