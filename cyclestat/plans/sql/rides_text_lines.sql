-- Clean rides as comma-separated lines: NULL empty, values with a comma, quote or line break quoted.
WITH rides AS (
    SELECT trip_id, date, CAST(month_int AS VARCHAR) AS month, CAST(day_int AS VARCHAR) AS day,
           CAST(year_int AS VARCHAR) AS year, CAST(duration_int AS VARCHAR) AS tripduration, gender,
           CAST(born_int AS VARCHAR) AS birthyear
    FROM ({typed_trips}) AS typed
    WHERE complete
)
SELECT concat_ws(',',
    coalesce(CASE WHEN regexp_matches(trip_id, '[,"\r\n]') THEN '"' || replace(trip_id, '"', '""') || '"' ELSE trip_id END, ''),
    coalesce(CASE WHEN regexp_matches(date, '[,"\r\n]') THEN '"' || replace(date, '"', '""') || '"' ELSE date END, ''),
    coalesce(month, ''), coalesce(day, ''), coalesce(year, ''), coalesce(tripduration, ''),
    coalesce(CASE WHEN regexp_matches(gender, '[,"\r\n]') THEN '"' || replace(gender, '"', '""') || '"' ELSE gender END, ''),
    coalesce(birthyear, '')) AS line
FROM rides
