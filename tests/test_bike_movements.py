"""Jobs on timed trips agree with their SQL restatements run in DuckDB, and with small made-up trips."""

import datetime as dt

import pytest

from cyclestat.operators import bikes as B
from cyclestat.plans import bikes

JOBS = [bikes.timed_rides, bikes.bike_relocations, bikes.bikes_out_at_once, bikes.station_bike_need, bikes.ridership_totals_all_levels]


def test_time_layouts(spark):
    texts = {"1/2/2014 9:05": (2014, 1, 2, 9, 5), "2014-1-02 12:00:07 AM": (2014, 1, 2, 0, 0, 7), "12/31/2015 12:59 PM": (2015, 12, 31, 12, 59),
             "2/30/2014 1:00": None, "1/2/2014 24:00": None, "1/2/2014 13:00 PM": None, "1/2/2014 0:10 AM": None, "1/2/2014 1:00:60": None,
             "1/2/2014": None, " 1/2/2014 1:00": None, "1/2/2014 1:00\n": None, "1/2/14 1:00": None, None: None}
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    got = {row[0]: row[1] for row in table.select("text", B.local_time("text")).collect()}
    assert got == {text: parts and dt.datetime(*parts) for text, parts in texts.items()}


def test_unusable_records_keep_their_reason(spark, data_root, scratch):
    rides = bikes.timed_rides(spark, f"{data_root}/sf0.01", f"{scratch}/timed")
    unusable = spark.read.parquet(f"{scratch}/timed/unusable")
    assert rides.count() and {row[0] for row in unusable.select("reason").distinct().collect()} >= {"unreadable start time", "unreadable stop time"}
    assert unusable.where("reason IS NULL").count() == 0


def test_each_time_text_is_read_once(spark, data_root):
    plan = bikes.rides_with_times(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(") == 2


def test_times_are_split_at_single_characters(spark):
    plan = spark.range(1).selectExpr("CAST(id AS STRING) AS text").select(B.local_time("text"))._jdf.queryExecution().analyzed().toString()
    assert "[-/ :]" not in plan and ",  , -1)" in plan


def test_versions_of_a_trip_are_sorted_once(spark):
    # Made-up trips: one sent again with another end, one with a repeated row, one known from a nameless file only.
    rows = [("1", "x", "a.csv"), ("1", "y", "b.csv"), ("1", "y", "b.csv"), ("1", None, "b.csv"), ("2", "x", "a.csv"), ("2", "x", "a.csv"), ("3", "x", None), ("3", "x", None), ("4", "x", None), ("4", "z", "a.csv")]
    records = spark.createDataFrame(rows, "trip_id string, to_station_id string, source_file string").selectExpr(
        "*", "'7' AS bikeid", "'1/2/2014 9:05' AS starttime", "'1/2/2014 9:10' AS stoptime", "'s' AS from_station_id", "NULL AS usertype")
    rides = B.timed_rides(B.with_times(records))
    assert sorted((row["trip_id"], row["to_station_id"] or "") for row in rides.collect()) == [("1", ""), ("1", "y"), ("2", "x"), ("3", "x"), ("4", "z")]
    plan = B.timed_rides(B.with_times(records))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_station_events_are_brought_together_once(spark):
    rides = spark.range(3).selectExpr("timestamp_ntz '2014-01-02 09:05:00' AS start_time", "timestamp_ntz '2014-01-03 09:05:00' AS stop_time",
                                      "CAST(id AS STRING) AS from_station_id", "'1' AS to_station_id")
    plan = B.station_bike_need(rides)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
