"""Approximate answers with stated error bounds: quantiles, distinct counts, heavy hitters, samples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.functions.numeric import is_one
from cyclestat.operators.facts import broadcast_if_small, daily_facts, dated, join_on_day
from cyclestat.operators.rides import clean_rides, daily_rides
from cyclestat.operators.views import monthly_view
from cyclestat.schemas import CONDITIONS, DAY_KEYS

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 2000
# Theta sketch size (log2 of nominal entries): exact below 16384 distinct
# values, about 0.8% relative standard error above.
THETA_LG_ENTRIES = 14


def duration_quantiles_by_month(rides: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: exact ride count and the 50th, 90th and 99th percentile duration.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per month, merged
    across tasks; each answer is a duration that occurs in the data and is
    within ``n / accuracy`` ranks of the exact quantile.
    """
    timed = rides.where(F.col("month").isNotNull() & F.col("tripduration").isNotNull())
    q = F.percentile_approx("tripduration", [0.5, 0.9, 0.99], accuracy)
    per_month = timed.groupBy(F.col("month").alias("key")).agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
    return per_month.select("key", "rides", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def duration_median_by_condition(rides: DataFrame, daily_weather: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year and condition: rides on days with that condition and their approximate median duration.

    Rides are matched to the weather by an equi-join on the day; the weather
    (one row per day) are broadcast after a size check, so ride rows are
    not shuffled for the join.  One row per condition the day has is then
    generated before aggregating.
    """
    day_conditions = daily_weather.select(*DAY_KEYS, F.array(*[F.when(is_one(c), F.lit(c)) for c in CONDITIONS]).alias("conds"))
    timed = rides.where(F.col("tripduration").isNotNull()).select(*DAY_KEYS, "tripduration")
    joined = join_on_day(timed, broadcast_if_small(day_conditions))
    per_condition = joined.select("year", "tripduration", F.explode(F.filter("conds", lambda c: c.isNotNull())).alias("condition"))
    return per_condition.groupBy("year", "condition").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("tripduration", 0.5, accuracy).cast("int").alias("median"),
    )


def approx_distinct(c: str, lg_entries: int = THETA_LG_ENTRIES):
    """Aggregate: theta-sketch estimate of the distinct non-NULL values of a column.

    A theta sketch keeps the exact set of value hashes until it holds
    ``2**lg_entries`` of them, so small groups are counted exactly, and
    samples hashes beyond that (relative standard error about
    ``1 / sqrt(2**lg_entries)``, 0.8% by default).  Sketches merge across
    tasks, so a group's values are never gathered in one place.  (A
    HyperLogLog counts small groups approximately: with a few dozen values
    one register collision already costs more than 5%.)
    """
    # The sketch passes over empty texts, which are values too; a prefix keeps them in.
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_entries)).cast("bigint")


def distinct_trip_ids_by_month(rides: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per year and month: exact rides and an estimate of distinct trip ids."""
    return rides.where(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rides"),
        approx_distinct("trip_id", lg_entries).alias("distinct_trip_ids"),
    )


def distinct_bikes_by_day(rides_with_bike: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per dated day: exact rides and an estimate of distinct bikes."""
    return dated(rides_with_bike).groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rides"),
        approx_distinct("bikeid", lg_entries).alias("distinct_bikes"),
    )


def bike_summaries(rides: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per calendar month (its first day) a summary of the bikes ridden, from which unions and overlaps can be estimated."""
    return rides.groupBy(F.trunc("start_time", "month").alias("month")).agg(
        F.theta_sketch_agg(F.concat(F.lit("="), "bikeid"), lg_entries).alias("bikes"))


def merged_summaries(summaries: DataFrame, period: Column, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Summaries of longer periods from those of months; ``period`` names the period that a ``month`` belongs to."""
    return summaries.groupBy(period.alias("month")).agg(F.theta_union_agg("bikes", lg_entries).alias("bikes"))


def bikes_in_both(summaries: DataFrame) -> DataFrame:
    """For each two periods of :func:`bike_summaries`, estimates of the bikes in each and in both."""
    first = summaries.select(F.col("month").alias("first_month"), F.col("bikes").alias("first"))
    second = summaries.select(F.col("month").alias("second_month"), F.col("bikes").alias("second"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    # One row per month on either side, however many trips there are.
    return first.join(second, F.col("first_month") < F.col("second_month")).select(
        "first_month", "second_month", estimate("first").alias("in_first"), estimate("second").alias("in_second"),
        estimate(F.theta_intersection("first", "second")).alias("in_both"))


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    # Misra-Gries step: subtract the (k+1)-th largest count and keep what stays positive.
    if len(counts) <= k:
        return counts
    threshold = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - threshold
    return reduced[reduced > 0]


def _heavy_hitter_partitions(column: str, k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            values = pdf[column].astype(object).where(pdf[column].notna(), None)
            batch_counts = values.value_counts(dropna=False)
            counts = counts.add(batch_counts, fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = _reduce_counters(counts, k)
        counts = _reduce_counters(counts, k)
        keys = [None if (isinstance(v, float) and v != v) else v for v in counts.index]
        yield pd.DataFrame({"value": pd.Series(keys, dtype=object), "count": counts.to_numpy(dtype="int64")})
    return run


def heavy_hitters(df: DataFrame, column: str, counters: int = 1000) -> DataFrame:
    """Misra-Gries frequent-item summary of a text column: candidate values with lower-bound counts.

    Each task keeps at most ``counters`` counters over its rows, and the
    per-task summaries are summed by value in a distributed aggregation.
    Every count is at most ``n / (counters + 1)`` below the exact count, and
    a value missing from the result occurs at most that often; NULL is a
    value of its own.  Memory per task is bounded by the counters, not by
    the number of distinct values, and a value holding a large share of all
    rows is counted inside each task without a shuffle.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
    partial = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _heavy_hitter_partitions(column, counters), schema
    )
    return partial.groupBy("value").agg(F.sum("count").cast("bigint").alias("count"))


def busy_start_stations(rides_with_station: DataFrame, report_share: float = 0.02, counters: int = 1000) -> DataFrame:
    """Start stations whose estimated share of all rides is at least ``report_share``.

    With 1000 counters the estimate is within 0.1% of all rides, so with the
    default 2% cut every station above 2.5% is reported and none below 1.5%.
    The total is a scalar subquery, evaluated once.
    """
    n = rides_with_station.select(F.count(F.lit(1))).scalar()
    hitters = heavy_hitters(rides_with_station, "from_station_id", counters)
    with_share = hitters.select(
        F.col("value").alias("from_station_id"), F.col("count").alias("rides"),
        (F.col("count") / n).alias("share"),
    )
    return with_share.where(F.col("share") >= report_share)


def sampled_monthly_view(trips: DataFrame, daily_weather: DataFrame, fraction: float = 0.1,
                         seed: int = 17, age_year: int = 2015) -> DataFrame:
    """A quick preview of the monthly view from a sample of trip records.

    A seeded hash of its content decides whether a record is kept, so the
    same records are, however they are stored and on any number of cores;
    the view is built from the sample as from the full data, then trip
    counts are scaled by ``1 / fraction``.  Means are estimates; ``fraction``
    is reported with every row.
    """
    share = F.pmod(F.xxhash64(*trips.columns, F.lit(seed)), F.lit(1_000_000))
    sample = trips.where(share < fraction * 1_000_000)
    facts = daily_facts(daily_rides(clean_rides(sample), age_year), daily_weather)
    view = monthly_view(facts)
    return view.select(
        "key", "month", "avgtrip",
        F.round(F.col("numtrips") / F.lit(fraction)).cast("bigint").alias("numtrips"),
        "avgage", "temp", "visibility", "windspeed", F.lit(fraction).alias("fraction"),
    )
