-- Station days whose readings include missing-value sentinels.
SELECT year, month, day,
       count(*) FILTER (WHERE meanTemperature = 9999.9 OR meanVisibility = 999.9 OR meanWindSpeed = 999.9)
           AS sentinel_readings,
       count(*) AS readings
FROM weather_readings
WHERE station = 725340
GROUP BY year, month, day
HAVING count(*) FILTER (WHERE meanTemperature = 9999.9 OR meanVisibility = 999.9 OR meanWindSpeed = 999.9) > 0
