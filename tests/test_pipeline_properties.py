"""Round trips, restarts, incremental runs and invariants of the pipeline."""

import pytest
from pyspark.sql import functions as F

from cyclestat.operators.facts import daily_facts
from cyclestat.operators.rides import clean_rides, daily_rides
from cyclestat.operators.views import monthly_view
from cyclestat.operators.weather import daily_weather
from cyclestat.plans import analysis, daily, ingest
from cyclestat.plans.common import facts_of, readings_of, trip_records
from cyclestat.schemas import DAILY_FACTS
from cyclestat.sources import keyed_store
from cyclestat.sources.text_tables import read_delimited
from cyclestat.streaming import jobs as streams


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_partitioning_does_not_change_the_views(spark, sf001):
    trips, readings = trip_records(spark, sf001), readings_of(spark, sf001)
    base = monthly_view(daily_facts(daily_rides(clean_rides(trips)), daily_weather(readings)))
    shuffled = monthly_view(daily_facts(daily_rides(clean_rides(trips.repartition(7, "bikeid"))),
                                        daily_weather(readings.repartition(5))))
    assert rows(base) == rows(shuffled)


def test_monthly_trips_sum_to_daily_trips_and_clear_means_no_flag(spark, sf001):
    facts = facts_of(spark, sf001)
    assert monthly_view(facts).agg(F.sum("numtrips")).first()[0] == facts.agg(F.sum("numtrips")).first()[0]
    flagged = facts.where("clear = 1 AND (fog = 1 OR rain = 1 OR snow = 1 OR hail = 1 OR thunder = 1 OR tornado = 1)")
    assert flagged.count() == 0


def test_other_stations_have_no_effect(spark, sf001):
    readings = readings_of(spark, sf001)
    alone = daily_weather(readings.where("station = 725340"))
    assert rows(alone) == rows(daily_weather(readings))


def test_daily_facts_text_round_trip(spark, sf001, scratch):
    lines = ingest.export_daily_facts_text(spark, sf001, f"{scratch}/facts_text")
    assert lines.count() > 0
    back = read_delimited(spark, f"{scratch}/facts_text", DAILY_FACTS)
    assert rows(back) == rows(facts_of(spark, sf001))


def test_text_export_refuses_existing_folder(spark, sf001, scratch):
    ingest.export_rides_text(spark, sf001, f"{scratch}/rides_text")
    with pytest.raises(Exception):
        ingest.export_rides_text(spark, sf001, f"{scratch}/rides_text")


def test_resume_after_stop_counts_each_file_once(spark, sf001, scratch):
    out = f"{scratch}/resume"
    partial = ingest.resume_trip_ingest(spark, sf001, out, batches=4, stop_after=1)
    finished = ingest.resume_trip_ingest(spark, sf001, out, batches=4)
    again = ingest.resume_trip_ingest(spark, sf001, out, batches=4)
    full = clean_rides(trip_records(spark, sf001), keep=["source_file"])
    assert 0 < partial.count() < full.count()
    assert rows(finished) == rows(full) == rows(again)


def test_weather_store_refuses_several_years(spark, sf001, scratch):
    with pytest.raises(keyed_store.DuplicateKeyError):
        daily.publish_weather_view(spark, sf001, year=None, store_path=f"{scratch}/weather_store")


def test_weather_store_unchanged_for_a_year_without_facts(spark, sf001, scratch):
    stored = rows(spark.read.parquet(f"{sf001}/stored_weather_view.parquet"))
    assert rows(daily.publish_weather_view(spark, sf001, year=1990, store_path=f"{scratch}/ws")) == stored


def test_refresh_twice_changes_nothing(spark, sf001, scratch):
    first = rows(ingest.refresh_views(spark, sf001, f"{scratch}/run1"))
    second = rows(ingest.refresh_views(spark, sf001, f"{scratch}/run2",
                                       month_store=f"{scratch}/run1/month_store",
                                       weather_store=f"{scratch}/run1/weather_store"))
    assert first == second


@pytest.mark.parametrize("job", [streams.stream_daily_rides, streams.stream_clean_rides,
                                 streams.stream_request_counts_hourly, streams.stream_dedup_trip_records,
                                 streams.stream_trip_file_ingest])
def test_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch, job):
    out = f"{scratch}/{job.__name__}"
    first = rows(job(spark, sf001, out))
    assert rows(job(spark, sf001, out)) == first


def test_stream_trip_file_ingest_equals_batch(spark, sf001):
    assert rows(streams.stream_trip_file_ingest(spark, sf001)) == rows(ingest.ingest_trip_files(spark, sf001))


def test_condition_pairs_and_correlation_against_driver_side_sums(spark, sf001):
    facts = facts_of(spark, sf001).collect()
    flags = ["fog", "rain", "snow", "hail", "thunder", "tornado"]
    got = {(r["year"], r["first"], r["second"]): (r["days"], r["trips"])
           for r in analysis.condition_pair_trips(spark, sf001).collect()}
    years = {f["year"] for f in facts}
    assert len(got) == 15 * len(years)
    for (year, a, b), (days, trips) in got.items():
        both = [f for f in facts if f["year"] == year and f[a] == 1 and f[b] == 1]
        assert (days, trips) == (len(both), sum(f["numtrips"] for f in both))
    import numpy as np
    for r in analysis.trips_weather_correlation(spark, sf001).collect():
        year_rows = [f for f in facts if f["year"] == r["year"]]
        assert r["days"] == len(year_rows)
        pairs = [(f["numtrips"], f["temp"]) for f in year_rows if f["temp"] is not None]
        expected = np.corrcoef(np.array(pairs, dtype=float).T)[0, 1]
        assert r["corr_temp"] == pytest.approx(expected, rel=1e-9)


def test_lookup_prunes_to_one_partition(spark, scratch):
    from cyclestat.schemas import MONTHLY_VIEW
    store = f"{scratch}/store"
    keyed_store.publish(spark.createDataFrame([(k, "m", 1, 1, 1, 1.0, 1.0, 1.0) for k in range(1, 13)], MONTHLY_VIEW), store)
    found = keyed_store.lookup(keyed_store.read_store(spark, store, MONTHLY_VIEW), "7")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key" in plan and found.count() == 1


def test_no_python_stage_in_ride_roll_up(spark, sf001):
    plan = daily_rides(clean_rides(trip_records(spark, sf001)))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan


def test_quarantine_keeps_whole_records(spark, sf001, scratch):
    from cyclestat.schemas import TRIP_FIELDS
    ingest.incomplete_trip_quarantine(spark, sf001, f"{scratch}/q")
    stored = spark.read.parquet(f"{scratch}/q")
    assert set(TRIP_FIELDS) | {"source_file", "missing"} <= set(stored.columns)
    raw = trip_records(spark, sf001)
    kept = clean_rides(raw).count()
    assert stored.count() + kept == raw.count()


def test_hot_start_station_is_aggregated_map_side(spark):
    # Made-up trips: one start station holds a third of all rows.
    trips = spark.range(0, 30000).select(
        F.col("id").cast("string").alias("trip_id"),
        F.lit("7/4/2014 12:00").alias("starttime"), F.lit("7/4/2014 12:10").alias("stoptime"),
        F.lit("1").alias("bikeid"), (F.col("id") % 900 + 60).cast("string").alias("tripduration"),
        F.when(F.col("id") % 3 == 0, F.lit("2271")).otherwise((F.col("id") % 97).cast("string")).alias("from_station_id"),
        F.lit("x").alias("from_station_name"), F.lit("y").alias("to_station_id"), F.lit("z").alias("to_station_name"),
        F.lit("Subscriber").alias("usertype"), F.lit("Male").alias("gender"), F.lit("1980").alias("birthyear"),
    )
    from cyclestat.operators.facts import station_daily_facts
    weather = spark.createDataFrame([(2014, 7, 4, 80.0, 0, 1)], "year int, month int, day int, temp double, rain int, clear int")
    out = station_daily_facts(clean_rides(trips, keep=["from_station_id"]), weather)
    hot = out.where("from_station_id = '2271'").first()
    assert hot["numtrips"] == 10000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_avg" in plan


def test_decode_writes_a_reject_report(spark, sf001, scratch):
    readings = ingest.decode_weather_records(spark, sf001, f"{scratch}/decode")
    report = {r["reason"]: r["records"] for r in spark.read.parquet(f"{scratch}/decode/decode_report").collect()}
    rejects = spark.read.parquet(f"{scratch}/decode/weather_rejects")
    assert sum(report.values()) == rejects.count() > 0
    assert readings.count() + rejects.count() == spark.read.parquet(f"{sf001}/weather_records.parquet").count()
