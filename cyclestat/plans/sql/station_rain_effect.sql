-- Per start station: trips on rainy days, and those that clear days of the same months lead one to expect.
WITH days AS (SELECT year, month, day, rain, clear FROM ({daily_facts}) AS facts),
months AS (
    SELECT year, month, count(*) FILTER (clear = 1) AS clear_days, count(*) FILTER (rain = 1) AS rain_days
    FROM days GROUP BY year, month HAVING count(*) FILTER (clear = 1) > 0
),
station_months AS (
    SELECT t.from_station_id, m.year, m.month,
           count(*) FILTER (d.rain = 1) AS rain_trips,
           CAST(count(*) FILTER (d.clear = 1) AS DOUBLE) / m.clear_days * m.rain_days AS expected
    FROM ({typed_trips}) AS t
    JOIN days AS d ON t.year_int = d.year AND t.month_int = d.month AND t.day_int = d.day
    JOIN months AS m ON m.year = d.year AND m.month = d.month
    WHERE t.complete AND t.duration_int IS NOT NULL
    GROUP BY t.from_station_id, m.year, m.month, m.clear_days, m.rain_days
)
SELECT from_station_id, CAST(sum(rain_trips) AS BIGINT) AS rain_trips, sum(expected) AS expected_trips,
       sum(rain_trips) / nullif(sum(expected), 0) AS ratio
FROM station_months GROUP BY from_station_id
