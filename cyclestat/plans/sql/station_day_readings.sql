-- Per day of the station: readings, flags with both values, flags NULL in every reading.
SELECT year, month, day, count(*) AS readings,
       CAST((min(fog) = 0 AND max(fog) = 1) IS TRUE AS INTEGER) + CAST((min(rain) = 0 AND max(rain) = 1) IS TRUE AS INTEGER)
     + CAST((min(snow) = 0 AND max(snow) = 1) IS TRUE AS INTEGER) + CAST((min(hail) = 0 AND max(hail) = 1) IS TRUE AS INTEGER)
     + CAST((min(thunder) = 0 AND max(thunder) = 1) IS TRUE AS INTEGER)
     + CAST((min(tornado) = 0 AND max(tornado) = 1) IS TRUE AS INTEGER) AS split_flags,
       CAST(count(fog) = 0 AS INTEGER) + CAST(count(rain) = 0 AS INTEGER) + CAST(count(snow) = 0 AS INTEGER)
     + CAST(count(hail) = 0 AS INTEGER) + CAST(count(thunder) = 0 AS INTEGER)
     + CAST(count(tornado) = 0 AS INTEGER) AS null_flags
FROM weather_readings
WHERE station = 725340
GROUP BY year, month, day
