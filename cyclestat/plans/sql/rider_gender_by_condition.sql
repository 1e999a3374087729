-- Per year, condition and rider gender: timed trips on days with the condition and their rounded mean duration.
WITH rides AS ({clean_rides}),
facts AS ({condition_facts})
SELECT f.year, f.condition, r.gender,
       count(r.tripduration) AS trips,
       CAST(floor(avg(r.tripduration) + 0.5) AS BIGINT) AS avgtrip
FROM rides AS r
JOIN facts AS f ON r.year = f.year AND r.month = f.month AND r.day = f.day
WHERE f.condition <> 'none'
GROUP BY f.year, f.condition, r.gender
