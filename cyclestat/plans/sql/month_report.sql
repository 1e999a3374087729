-- Month requests answered with the fresh monthly view's line, matched on exact key text.
WITH lines AS ({monthly_view})
SELECT r.request_id,
       coalesce(m.month, 'missing') || ' 2014' AS title,
       coalesce(m.month, 'missing') AS month,
       coalesce(CAST(m.avgtrip AS VARCHAR), 'missing') AS avgtrip,
       coalesce(CAST(m.numtrips AS VARCHAR), 'missing') AS numtrips,
       coalesce(CAST(m.avgage AS VARCHAR), 'missing') AS avgage,
       coalesce(CAST(m.temp AS VARCHAR), 'missing') AS temp,
       coalesce(CAST(m.visibility AS VARCHAR), 'missing') AS visibility,
       coalesce(CAST(m.windspeed AS VARCHAR), 'missing') AS windspeed
FROM month_requests AS r
JOIN lines AS m ON r.month_num = CAST(m.key AS VARCHAR)
