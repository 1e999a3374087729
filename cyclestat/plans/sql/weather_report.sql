-- The stored condition line under key 1 as text cells, 'missing' for NULL.
SELECT coalesce(CAST(avgfog AS VARCHAR), 'missing') AS avgfog,
       coalesce(CAST(totalfog AS VARCHAR), 'missing') AS totalfog,
       coalesce(CAST(avgrain AS VARCHAR), 'missing') AS avgrain,
       coalesce(CAST(totalrain AS VARCHAR), 'missing') AS totalrain,
       coalesce(CAST(avgsnow AS VARCHAR), 'missing') AS avgsnow,
       coalesce(CAST(totalsnow AS VARCHAR), 'missing') AS totalsnow,
       coalesce(CAST(avghail AS VARCHAR), 'missing') AS avghail,
       coalesce(CAST(totalhail AS VARCHAR), 'missing') AS totalhail,
       coalesce(CAST(avgthunder AS VARCHAR), 'missing') AS avgthunder,
       coalesce(CAST(totalthunder AS VARCHAR), 'missing') AS totalthunder,
       coalesce(CAST(avgtornado AS VARCHAR), 'missing') AS avgtornado,
       coalesce(CAST(totaltornado AS VARCHAR), 'missing') AS totaltornado,
       coalesce(CAST(avgclear AS VARCHAR), 'missing') AS avgclear,
       coalesce(CAST(totalclear AS VARCHAR), 'missing') AS totalclear
FROM stored_weather_view
WHERE key = 1
