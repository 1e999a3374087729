"""Approximate queries hold their stated error bounds against exact answers."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cyclestat.operators.sketches import heavy_hitters
from cyclestat.plans import analysis
from cyclestat.plans.common import facts_of, rides_of


def rank_ok(sorted_values, r, q, slack=0.01):
    n = len(sorted_values)
    at_most = bisect.bisect_right(sorted_values, r)
    below = bisect.bisect_left(sorted_values, r)
    return r in set(sorted_values) and at_most >= (q - slack) * n and below <= (q + slack) * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    durations = defaultdict(list)
    for r in rides_of(spark, tables_dir).where("month IS NOT NULL AND tripduration IS NOT NULL").collect():
        durations[r["month"]].append(r["tripduration"])
    got = analysis.approx_duration_quantiles_by_month(spark, tables_dir).collect()
    assert {r["key"] for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r["key"]])
        assert r["rides"] == len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert rank_ok(values, r[name], q), (r["key"], name)


def test_median_by_condition_within_rank_error(spark, sf001):
    facts = {(f["year"], f["month"], f["day"]): f for f in facts_of(spark, sf001).collect()}
    per = defaultdict(list)
    for r in rides_of(spark, sf001).where("tripduration IS NOT NULL").collect():
        f = facts.get((r["year"], r["month"], r["day"]))
        if f is None:
            continue
        for c in ["fog", "rain", "snow", "hail", "thunder", "tornado", "clear"]:
            if f[c] == 1:
                per[(r["year"], c)].append(r["tripduration"])
    got = analysis.approx_duration_median_by_condition(spark, sf001).collect()
    assert {(r["year"], r["condition"]) for r in got} == set(per)
    for r in got:
        values = sorted(per[(r["year"], r["condition"])])
        assert r["rides"] == len(values) and rank_ok(values, r["median"], 0.5)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_counts_within_five_percent(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    exact = rides_of(spark, tables_dir).where("year IS NOT NULL AND month IS NOT NULL").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("trip_id").alias("d"))
    got = analysis.approx_distinct_trip_ids_by_month(spark, tables_dir)
    for r in got.join(exact, ["year", "month"]).collect():
        assert r["rides"] == r["n"] and abs(r["distinct_trip_ids"] - r["d"]) <= 0.05 * r["d"]
    assert got.count() == exact.count()
    rides = rides_of(spark, tables_dir, keep=["bikeid"]).where("year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL")
    exact = rides.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("bikeid").alias("d"))
    got = analysis.approx_distinct_bikes_by_day(spark, tables_dir)
    for r in got.join(exact, ["year", "month", "day"]).collect():
        assert r["rides"] == r["n"] and abs(r["distinct_bikes"] - r["d"]) <= 0.05 * r["d"]
    assert got.count() == exact.count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_busy_stations_bounds(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    stations = [r["from_station_id"] for r in rides_of(spark, tables_dir, keep=["from_station_id"]).collect()]
    n, counts = len(stations), Counter(stations)
    got = {r["from_station_id"]: r for r in analysis.approx_busy_start_stations(spark, tables_dir).collect()}
    for station, c in counts.items():
        if c / n >= 0.025:
            assert station in got
        if c / n < 0.015:
            assert station not in got
    for station, r in got.items():
        assert abs(r["rides"] - counts[station]) <= 0.005 * n
        assert r["share"] == pytest.approx(r["rides"] / n)


def test_heavy_hitters_keep_null_and_empty_apart(spark):
    rows = [(None,)] * 50 + [("",)] * 30 + [("a",)] * 15 + [(str(i),) for i in range(200)]
    df = spark.createDataFrame(rows, "s string").repartition(3)
    got = {r["value"]: r["count"] for r in heavy_hitters(df, "s", counters=20).collect()}
    n = len(rows)
    for value, exact in [(None, 50), ("", 30), ("a", 15)]:
        assert exact - n / 21 <= got.get(value, 0) <= exact


def test_sampled_view_estimates_trip_counts(spark, sf001):
    from cyclestat.plans import daily
    full = {r["key"]: r["numtrips"] for r in daily.monthly_view(spark, sf001).collect()}
    sample = {r["key"]: r for r in analysis.sampled_monthly_view(spark, sf001, fraction=0.5).collect()}
    assert set(sample) <= set(full) and all(r["fraction"] == 0.5 for r in sample.values())
    total_full, total_sample = sum(full.values()), sum(r["numtrips"] for r in sample.values())
    assert abs(total_sample - total_full) <= 0.05 * total_full


def test_heavy_hitters_bound_holds_with_a_hot_value_and_many_rare_ones(spark):
    # A third of the rows hold one value; the rest spread over 1000 values,
    # far more than the 10 counters each task may keep.
    counters = 10
    rows = spark.range(0, 6000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 1000).cast("string")))
        .alias("station")
    )
    n = 6000
    exact = {r["station"]: r["count"] for r in rows.groupBy("station").count().collect()}
    found = {r["value"]: r["count"] for r in heavy_hitters(rows, "station", counters).collect()}
    bound = n / (counters + 1)
    for value, count in exact.items():
        estimate = found.get(value, 0)
        assert 0 <= count - estimate <= bound, value
    assert set(found) <= set(exact)
    assert found["hot"] >= exact["hot"] - bound
