"""The whole pipeline on a hand-worked case: CSV files and binary readings to both views."""

import pytest
from pyspark.sql import functions as F

import golden
from thrift_encoding import COLUMNS, reading
from cyclestat.operators.facts import daily_facts
from cyclestat.operators.rides import clean_rides, daily_rides
from cyclestat.operators.views import monthly_view, weather_view
from cyclestat.operators.weather import daily_weather
from cyclestat.sources.trip_csv import ingest_trip_files, read_trip_csv
from cyclestat.sources.weather_records import readings


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def trip_files(spark):
    return spark.createDataFrame([("trips_a.csv", golden.TRIPS_A), ("trips_b.csv", golden.TRIPS_B)],
                                 "file_name string, body string")


@pytest.fixture(scope="module")
def weather(spark):
    payloads = [(i, reading(dict(zip(COLUMNS, row)))) for i, row in enumerate(golden.WEATHER)]
    return readings(spark.createDataFrame(payloads, "record_key bigint, payload binary"))


@pytest.fixture(scope="module")
def facts(trip_files, weather):
    return daily_facts(daily_rides(clean_rides(ingest_trip_files(trip_files))), daily_weather(weather))


def test_rides_from_files(trip_files):
    got = clean_rides(ingest_trip_files(trip_files))
    assert sorted(tuple(r) for r in got.collect()) == sorted(golden.RIDES, key=lambda r: tuple(map(str, r)))


def test_rides_from_csv_reader(spark, tmp_path, trip_files):
    for name, body in [("trips_a.csv", golden.TRIPS_A), ("trips_b.csv", golden.TRIPS_B)]:
        (tmp_path / name).write_text(body)
    got = clean_rides(read_trip_csv(spark, str(tmp_path)))
    assert sorted(tuple(map(str, r)) for r in got.collect()) == sorted(tuple(map(str, r)) for r in golden.RIDES)


def test_daily_facts(facts):
    assert rows(facts) == sorted(golden.DAILY_FACTS)


def test_monthly_view(facts):
    assert rows(monthly_view(facts)) == sorted(golden.MONTHLY_VIEW)


def test_weather_view(facts):
    assert [tuple(r) for r in weather_view(facts).collect()] == golden.WEATHER_VIEW


def test_weather_view_year_filter(facts):
    assert weather_view(facts, 2015).count() == 0
    assert weather_view(facts, 2014).count() == 1


def test_empty_inputs_give_empty_views(spark, facts):
    empty = facts.where(F.lit(False))
    assert monthly_view(empty).count() == 0
    assert weather_view(empty).count() == 0
    assert monthly_view(empty).columns == ["key", "month", "avgtrip", "numtrips", "avgage", "temp", "visibility", "windspeed"]
