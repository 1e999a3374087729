"""Views of chosen trip files, versions of re-exported trips, and the backtest of the count model."""

import math

import numpy as np
import pytest
from cyclestat.operators.rides import corrected_rides
from cyclestat.plans import ingest
from cyclestat.schemas import DAILY_FACTS, TRIP_RECORD, names


@pytest.mark.parametrize("pattern,chosen", [
    ("Trips_2014*", ["Trips_2014_Q1.csv"]), ("*Q1*", ["Trips_2014_Q1.csv", "TripsX2014_Q1.csv"]), ("trips*", []), ("a%*", ["a%b"]),
    ("*", ["Trips_2014_Q1.csv", "TripsX2014_Q1.csv", "a%b", "a\\b", None]), ("a\\b", ["a\\b"]),
])
def test_file_name_patterns(spark, pattern, chosen):
    files = [("Trips_2014_Q1.csv",), ("TripsX2014_Q1.csv",), ("a%b",), ("a\\b",), (None,)]
    found = spark.createDataFrame(files, "file_name string").where(ingest.name_matches("file_name", pattern))
    assert {row[0] for row in found.collect()} == set(chosen)


def test_one_year_of_files_has_fewer_trips_than_all(spark, sf001):
    year, every = ({row["key"]: row["numtrips"] for row in ingest.year_views_from_files(spark, sf001, pattern).collect()}
                   for pattern in ("Trips_2014*", "*"))
    assert year.keys() <= every.keys() and 0 < sum(year.values()) < sum(every.values())
    assert ingest.year_views_from_files(spark, sf001, "no such file").count() == 0


def test_latest_version_of_a_trip_counts(spark):
    # Made-up records: trip 1 is sent again with another duration, trip 2 twice within a file, trip 3 again but incomplete.
    def record(trip, duration, file, gender="Male"):
        return (trip, "1/2/2014 9:00", "1/2/2014 9:10", "7", duration, "5", None, "6", None, "Subscriber", gender, "1980", file)

    rows = [record("1", "60", "a"), record("1", "60", "a"), record("1", "90", "b"), record("2", "10", "a"), record("2", "10", "a"),
            record("2", "20", "a"), record("3", "30", "a"), record("3", "40", "b", gender=""), record("4", "50", None)]
    got = corrected_rides(spark.createDataFrame(rows, TRIP_RECORD)).select("source_file", "trip_id", "tripduration").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("b", "1", 90), ("a", "2", 10), ("a", "2", 20), ("a", "3", 30), (None, "4", 50)], key=repr)
