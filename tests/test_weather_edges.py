"""Edge cases of the per-station weather operators on hand-built readings."""

from cyclestat.operators.weather import station_coverage

READING_COLUMNS = "station INT, year INT, month INT, day INT"


def test_station_coverage_counts_null_parts_and_repeats(spark):
    readings = spark.createDataFrame(
        [
            (1, 2014, 6, 1), (1, 2014, 6, 1), (1, 2014, 6, 1),  # one day, three readings
            (1, 2014, 6, 2),
            (1, 2014, None, 2), (1, 2014, None, 2),             # NULL month: a day of its own
            (1, 2014, 6, None),
            (1, 2015, 1, 1),
            (None, 2014, 6, 1), (None, None, 6, 1),             # NULL station and year group
        ],
        READING_COLUMNS,
    )
    rows = {(r["station"], r["year"]): (r["days"], r["readings"])
            for r in station_coverage(readings).collect()}
    assert rows == {
        (1, 2014): (4, 7),
        (1, 2015): (1, 1),
        (None, 2014): (1, 1),
        (None, None): (1, 1),
    }
