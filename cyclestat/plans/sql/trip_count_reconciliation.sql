-- Every trip record counted once, by user type and by the first reason that keeps it from the views.
SELECT t.usertype,
       CASE WHEN NOT t.complete THEN 'incomplete'
            WHEN t.year_int IS NULL OR t.month_int IS NULL OR t.day_int IS NULL THEN 'undated'
            WHEN t.duration_int IS NULL THEN 'untimed'
            WHEN w.year IS NULL THEN 'no_weather'
            ELSE 'published' END AS outcome,
       count(*) AS trips
FROM ({typed_trips}) AS t
LEFT JOIN ({daily_weather}) AS w ON t.year_int = w.year AND t.month_int = w.month AND t.day_int = w.day
GROUP BY ALL
