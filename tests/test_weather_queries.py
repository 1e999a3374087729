"""Queries over trips and weather agree with SQL restatements over the decoded readings.

DuckDB gets the raw tables plus ``weather_readings``: the accepted readings,
decoded here on the test's side, record by record.
"""

import os
import re
from functools import lru_cache

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cyclestat.plans import analysis, daily, ingest
from cyclestat.sources.weather_records import READING_COLUMNS, decode_payload
from cyclestat.streaming import jobs as streams

CASES = [
    (daily.daily_weather, "daily_weather"),
    (daily.daily_facts, "daily_facts"),
    (daily.monthly_view, "monthly_view"),
    (daily.monthly_view_by_year, "monthly_view_by_year"),
    (daily.weather_view, "weather_view"),
    (daily.month_report, "month_report"),
    (daily.month_request_outcomes, "month_request_outcomes"),
    (daily.month_view_changes, "month_view_changes"),
    (daily.publish_monthly_view, "published_month_store"),
    (daily.publish_weather_view, "published_weather_store"),
    (analysis.condition_day_counts, "condition_day_counts"),
    (analysis.rider_age_by_condition, "rider_age_by_condition"),
    (analysis.rider_gender_by_condition, "rider_gender_by_condition"),
    (analysis.trip_duration_by_user_type, "trip_duration_by_user_type"),
    (analysis.rain_vs_clear_by_month, "rain_vs_clear_by_month"),
    (analysis.trips_by_temperature_band, "trips_by_temperature_band"),
    (analysis.unmatched_trip_days, "unmatched_trip_days"),
    (analysis.daily_weather_all_stations, "daily_weather_all_stations"),
    (analysis.station_day_readings, "station_day_readings"),
    (analysis.weather_sentinel_readings, "weather_sentinel_readings"),
    (analysis.weather_station_coverage, "weather_station_coverage"),
    (analysis.station_daily_facts, "station_daily_facts"),
    (analysis.station_rain_effect, "station_rain_effect"),
    (analysis.trip_count_reconciliation, "trip_count_reconciliation"),
    (analysis.monthly_trip_means_unrounded, "monthly_trip_means_unrounded"),
    (ingest.monthly_view_from_text, "monthly_view"),
    (ingest.weather_view_from_text, "weather_view"),
    (ingest.refresh_views, "published_month_store"),
    (ingest.merge_daily_facts, "daily_facts"),
    (streams.stream_daily_weather, "daily_weather"),
    (streams.stream_daily_facts, "daily_facts"),
    (streams.stream_monthly_view_publish, "published_month_store"),
]


@lru_cache(maxsize=4)
def decoded(tables_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    table = pq.read_table(f"{tables_dir}/weather_records.parquet").to_pydict()
    accepted, rejected = [], []
    for key, payload in zip(table["record_key"], table["payload"]):
        values, reason = decode_payload(payload)
        if reason is None:
            accepted.append([key, *values])
        else:
            rejected.append([key, reason, None if payload is None else len(payload)])
    readings = pd.DataFrame(accepted, columns=["record_key", *READING_COLUMNS])
    for c in READING_COLUMNS[:4] + READING_COLUMNS[7:]:
        readings[c] = readings[c].astype("Int32")
    return readings, pd.DataFrame(rejected, columns=["record_key", "reason", "size"])


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    readings, _ = decoded(tables_dir)
    con.register("weather_readings_frame", readings)
    con.execute("CREATE VIEW weather_readings AS SELECT * FROM weather_readings_frame")
    return con


DECIMAL_TEXT = re.compile(r"-?[0-9]+[.][0-9]+")


def canonical(rows):
    # Means are summed in a different order by each engine, so doubles (and
    # their text in report cells) are compared to six decimals.
    def cell(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, str) and DECIMAL_TEXT.fullmatch(v):
            return round(float(v), 6)
        if isinstance(v, float):
            return round(v, 6)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decoded_readings(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    readings, rejected = decoded(tables_dir)
    expected = [tuple(None if pd.isna(v) else v for v in r) for r in readings.astype(object).itertuples(index=False)]
    expected_rejects = [tuple(None if pd.isna(v) else v for v in r) for r in rejected.astype(object).itertuples(index=False)]
    got = [tuple(r) for r in ingest.decode_weather_records(spark, tables_dir).collect()]
    assert canonical(got) == canonical(expected)
    rejects = [tuple(r) for r in ingest.weather_decode_rejects(spark, tables_dir).collect()]
    assert canonical(rejects) == canonical(expected_rejects)
    streamed = [tuple(r) for r in streams.stream_decode_weather(spark, tables_dir).collect()]
    assert canonical(streamed) == canonical(expected)
