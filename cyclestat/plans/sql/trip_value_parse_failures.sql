-- Per typed column: complete trips whose value is NULL after typing, and their distinct source texts.
WITH complete AS (
    SELECT * FROM ({typed_trips}) AS typed WHERE complete
),
failures AS (
    SELECT 'month' AS column_name, starttime AS text FROM complete WHERE month_int IS NULL
    UNION ALL SELECT 'day', starttime FROM complete WHERE day_int IS NULL
    UNION ALL SELECT 'year', starttime FROM complete WHERE year_int IS NULL
    UNION ALL SELECT 'tripduration', tripduration FROM complete WHERE duration_int IS NULL
    UNION ALL SELECT 'birthyear', birthyear FROM complete WHERE born_int IS NULL
),
names(column_name) AS (
    VALUES ('month'), ('day'), ('year'), ('tripduration'), ('birthyear')
)
SELECT n.column_name,
       CAST(count(f.column_name) AS BIGINT) AS failures,
       CAST(count(DISTINCT f.text) AS BIGINT) AS distinct_texts
FROM names AS n LEFT JOIN failures AS f ON n.column_name = f.column_name
GROUP BY n.column_name
