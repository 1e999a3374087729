-- Every record of {source} with its completeness flag and its typed ride columns.
-- Dates split by regular expression (each part greedy from the left, dot matching
-- line breaks); numbers cast leniently (decimal text truncated toward zero, anything
-- else and values outside 32 bits NULL).
WITH texts AS (
    SELECT
        *,
        coalesce(trip_id <> '' AND starttime <> '' AND stoptime <> '' AND tripduration <> ''
                 AND gender <> '' AND birthyear <> '', false) AS complete,
        CASE WHEN regexp_matches(starttime, '(?s)^(.*) (.*)$')
             THEN regexp_extract(starttime, '(?s)^(.*) (.*)$', 1) END AS date,
        CASE WHEN regexp_matches(starttime, '(?s)^(.*)/(.*)/(.*) (.*)$')
             THEN regexp_extract(starttime, '(?s)^(.*)/(.*)/(.*) (.*)$', 1) END AS month_text,
        CASE WHEN regexp_matches(starttime, '(?s)^(.*)/(.*)/(.*) (.*)$')
             THEN regexp_extract(starttime, '(?s)^(.*)/(.*)/(.*) (.*)$', 2) END AS day_text,
        CASE WHEN regexp_matches(starttime, '(?s)^(.*)/(.*)/(.*) (.*)$')
             THEN regexp_extract(starttime, '(?s)^(.*)/(.*)/(.*) (.*)$', 3) END AS year_text
    FROM {source}
)
SELECT
    *,
    CASE WHEN regexp_matches(month_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CASE WHEN split_part(month_text, '.', 1) IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(split_part(month_text, '.', 1) AS INTEGER) END END AS month_int,
    CASE WHEN regexp_matches(day_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CASE WHEN split_part(day_text, '.', 1) IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(split_part(day_text, '.', 1) AS INTEGER) END END AS day_int,
    CASE WHEN regexp_matches(year_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CASE WHEN split_part(year_text, '.', 1) IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(split_part(year_text, '.', 1) AS INTEGER) END END AS year_int,
    CASE WHEN regexp_matches(tripduration, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CASE WHEN split_part(tripduration, '.', 1) IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(split_part(tripduration, '.', 1) AS INTEGER) END END AS duration_int,
    CASE WHEN regexp_matches(birthyear, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN CASE WHEN split_part(birthyear, '.', 1) IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(split_part(birthyear, '.', 1) AS INTEGER) END END AS born_int
FROM texts
