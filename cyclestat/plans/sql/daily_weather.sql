-- One station's readings per day: three means, majority flags and the clear-day marker.
SELECT year, month, day,
       avg(meanTemperature) AS temp, avg(meanVisibility) AS visibility, avg(meanWindSpeed) AS windspeed,
       CAST(floor(avg(fog) + 0.5) AS INTEGER) AS fog,
       CAST(floor(avg(rain) + 0.5) AS INTEGER) AS rain,
       CAST(floor(avg(snow) + 0.5) AS INTEGER) AS snow,
       CAST(floor(avg(hail) + 0.5) AS INTEGER) AS hail,
       CAST(floor(avg(thunder) + 0.5) AS INTEGER) AS thunder,
       CAST(floor(avg(tornado) + 0.5) AS INTEGER) AS tornado,
       CASE WHEN avg(fog) <> 0 OR avg(rain) <> 0 OR avg(snow) <> 0 OR avg(hail) <> 0
                 OR avg(thunder) <> 0 OR avg(tornado) <> 0 THEN 0
            WHEN avg(fog) IS NULL OR avg(rain) IS NULL OR avg(snow) IS NULL OR avg(hail) IS NULL
                 OR avg(thunder) IS NULL OR avg(tornado) IS NULL THEN NULL
            ELSE 1 END AS clear
FROM weather_readings
WHERE station = 725340
GROUP BY year, month, day
