"""Streaming jobs over tables that arrive as many files, one file per micro-batch."""

import pytest
from pyspark.sql import functions as F

from cyclestat.plans import daily
from cyclestat.streaming import jobs as streams


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The sf0.01 tables with trips, weather and requests each stored as a folder of several files."""
    root = str(tmp_path_factory.mktemp("split_tables"))
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    # Files cut by a hash of the bike, so a day's rides and the days' readings spread over files.
    trips.repartition(5, "bikeid").write.parquet(f"{root}/trip_records.parquet")
    weather = spark.read.parquet(f"{sf001}/weather_records.parquet")
    weather.repartition(3, F.col("record_key") % 7).write.parquet(f"{root}/weather_records.parquet")
    spark.read.parquet(f"{sf001}/month_requests.parquet").repartition(4).write.parquet(f"{root}/month_requests.parquet")
    spark.read.parquet(f"{sf001}/stored_month_view.parquet").write.parquet(f"{root}/stored_month_view.parquet")
    return root


def test_daily_facts_over_many_batches(spark, split_tables, scratch):
    got = streams.stream_daily_facts(spark, split_tables, f"{scratch}/facts", max_files=1)
    assert rows(got) == rows(daily.daily_facts(spark, split_tables))


def test_daily_rides_and_weather_over_many_batches(spark, split_tables, scratch):
    assert rows(streams.stream_daily_rides(spark, split_tables, f"{scratch}/r", max_files=1)) == \
        rows(daily.daily_rides(spark, split_tables))
    assert rows(streams.stream_daily_weather(spark, split_tables, f"{scratch}/w", max_files=1)) == \
        rows(daily.daily_weather(spark, split_tables))


def test_month_store_over_many_batches(spark, split_tables, scratch):
    got = streams.stream_monthly_view_publish(spark, split_tables, f"{scratch}/m", max_files=1)
    assert rows(got) == rows(daily.publish_monthly_view(spark, split_tables))


def test_hourly_counts_and_dedup_over_many_batches(spark, split_tables, sf001, scratch):
    assert rows(streams.stream_request_counts_hourly(spark, split_tables, f"{scratch}/h", max_files=1)) == \
        rows(streams.stream_request_counts_hourly(spark, sf001, f"{scratch}/h1"))
    assert rows(streams.stream_dedup_trip_records(spark, split_tables, f"{scratch}/d", max_files=1)) == \
        rows(spark.read.parquet(f"{sf001}/trip_records.parquet").distinct())


def test_clean_rides_decode_and_reports_over_many_batches(spark, split_tables, sf001, scratch):
    from cyclestat.plans import ingest
    assert rows(streams.stream_clean_rides(spark, split_tables, f"{scratch}/c", max_files=1)) == \
        rows(daily.clean_rides(spark, sf001))
    assert rows(streams.stream_decode_weather(spark, split_tables, f"{scratch}/dw", max_files=1)) == \
        rows(ingest.decode_weather_records(spark, sf001))
    assert rows(streams.stream_month_reports(spark, split_tables, f"{scratch}/mr", max_files=1)) == \
        rows(streams.stream_month_reports(spark, sf001, f"{scratch}/mr1"))


def test_silences_are_corrected_by_late_trips_and_across_restarts(spark, scratch):
    # Invented departures of two stations; each call of the job goes on where the last one stopped.
    def arrive(*trips):
        spark.createDataFrame(trips, "from_station_id string, starttime string").write.mode("append").parquet(f"{scratch}/trip_records.parquet")
        found = streams.stream_silent_stations(spark, scratch, f"{scratch}/out", max_files=1).collect()
        return {(r[0], f"{r[1]:%d %H:%M}", r[2] and f"{r[2]:%d %H:%M}") for r in found}

    assert arrive(("a", "1/1/2014 10:00"), ("b", "1/2/2014 10:00"), ("", "1/9/2014 10:00"), (None, "1/9/2014 10:00"), ("a", "soon")) == set()
    assert arrive(("b", "1/2/2014 10:01")) == {("a", "01 10:00", None)}
    assert arrive(("a", "1/5/2014 10:00")) == {("a", "01 10:00", "05 10:00"), ("b", "02 10:01", None)}
    assert arrive(("a", "2014-01-03 09:00"), ("a", "1/3/2014 9:00")) == {
        ("a", "01 10:00", "03 09:00"), ("a", "03 09:00", "05 10:00"), ("b", "02 10:01", None)}
    assert arrive(("a", "1/2/2014 9:30"), ("a", "1/4/2014 9:00")) == {("a", "04 09:00", "05 10:00"), ("b", "02 10:01", None)}
