-- Days present in both daily series, ride measures next to the day's weather.
SELECT r.year, r.month, r.day, r.avgtrip, r.numtrips, r.avgage,
       w.temp, w.visibility, w.windspeed, w.fog, w.rain, w.snow, w.hail, w.thunder, w.tornado, w.clear
FROM ({daily_rides}) AS r
JOIN ({daily_weather}) AS w ON r.year = w.year AND r.month = w.month AND r.day = w.day
