-- Per source file: rows read, complete rows, and complete rows with a full date or a duration.
SELECT source_file,
       count(*) AS rows,
       count(*) FILTER (WHERE complete) AS complete,
       count(*) FILTER (WHERE complete AND year_int IS NOT NULL AND month_int IS NOT NULL
                        AND day_int IS NOT NULL) AS dated,
       count(*) FILTER (WHERE complete AND duration_int IS NOT NULL) AS timed
FROM ({typed_trips}) AS typed
GROUP BY source_file
