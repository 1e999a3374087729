-- Shapes of start-time text (digit runs as 'n'), rows per shape and rows with full date parts.
SELECT regexp_replace(starttime, '[0-9]+', 'n', 'g') AS shape,
       count(*) AS rows,
       count(*) FILTER (WHERE year_int IS NOT NULL AND month_int IS NOT NULL AND day_int IS NOT NULL) AS parsed
FROM ({typed_trips}) AS typed
GROUP BY 1
