-- Daily facts turned into one row per (day, condition) the day has, 'none' when it has none.
SELECT f.*, c.condition
FROM ({daily_facts}) AS f,
     (VALUES ('fog'), ('rain'), ('snow'), ('hail'), ('thunder'), ('tornado'), ('clear'), ('none')) AS c(condition)
WHERE (c.condition = 'fog' AND f.fog = 1) OR (c.condition = 'rain' AND f.rain = 1)
   OR (c.condition = 'snow' AND f.snow = 1) OR (c.condition = 'hail' AND f.hail = 1)
   OR (c.condition = 'thunder' AND f.thunder = 1) OR (c.condition = 'tornado' AND f.tornado = 1)
   OR (c.condition = 'clear' AND f.clear = 1)
   OR (c.condition = 'none' AND NOT coalesce(f.fog = 1 OR f.rain = 1 OR f.snow = 1 OR f.hail = 1
                                             OR f.thunder = 1 OR f.tornado = 1 OR f.clear = 1, false))
