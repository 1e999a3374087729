-- Fresh monthly view against the stored one: every key classified, with both trip counts.
WITH new AS ({monthly_view})
SELECT coalesce(n.key, o.key) AS key,
       CASE WHEN o.key IS NULL THEN 'added'
            WHEN n.key IS NULL THEN 'kept'
            WHEN n.month IS NOT DISTINCT FROM o.month AND n.avgtrip IS NOT DISTINCT FROM o.avgtrip
                 AND n.numtrips IS NOT DISTINCT FROM o.numtrips AND n.avgage IS NOT DISTINCT FROM o.avgage
                 AND n.temp IS NOT DISTINCT FROM o.temp AND n.visibility IS NOT DISTINCT FROM o.visibility
                 AND n.windspeed IS NOT DISTINCT FROM o.windspeed THEN 'same'
            ELSE 'changed' END AS change,
       o.numtrips AS old_numtrips, n.numtrips AS new_numtrips
FROM new AS n FULL OUTER JOIN stored_month_view AS o ON n.key = o.key
