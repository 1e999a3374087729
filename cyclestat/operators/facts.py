"""Daily facts: the ride and weather series joined by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.functions.numeric import round_half_up
from cyclestat.schemas import DAILY_FACTS, DAY_KEYS, names


def join_on_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on (year, month, day); a day with a NULL part never matches.

    The right side's undated rows are dropped first and the keys are then
    compared null-safe, which gives exactly the inner-join result.  Written
    this way because a plain equi-join makes the optimizer infer
    ``IS NOT NULL`` filters on the left keys and push them down to the raw
    scan, re-evaluating the date parsing inside the filter.

    Both sides are daily aggregates, one row per day, so the join is
    one-to-one.  No broadcast hint: adaptive execution measures the
    aggregated sides at run time and broadcasts one when it is small, and
    falls back to a shuffle join otherwise.
    """
    right = dated(right)
    cond = [left[k].eqNullSafe(right[k]) for k in DAY_KEYS]
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[k] for k in DAY_KEYS],
                         *[left[c] for c in left.columns if c not in DAY_KEYS],
                         *[right[c] for c in right.columns if c not in DAY_KEYS])


def daily_facts(daily_rides: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """One row per day present on both sides: ride measures next to the day's weather."""
    return join_on_day(daily_rides, daily_weather).select(*names(DAILY_FACTS))


# Largest table (in rows) that is broadcast to every task for a join.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit_rows`` rows, else unchanged.

    Used for per-day and per-month tables joined to row-level data: their
    size follows the calendar, not the data, but is checked rather than
    assumed.  The table is checkpointed to the session's checkpoint folder
    (computed once, lineage cut, nothing held in executor memory) and its
    rows counted, at most ``limit_rows + 1`` of them; above the limit the
    join falls back to a shuffle join.
    """
    df = df.checkpoint(eager=True)
    if df.limit(limit_rows + 1).count() <= limit_rows:
        return F.broadcast(df)
    return df


def on_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (year, month, day) is one of the dated ``days`` (a semi-join).

    Like :func:`join_on_day`, the keys compare null-safe against dated days
    only, so no filter is pushed into the computation of ``df``'s keys.
    """
    days = dated(days.select(*DAY_KEYS))
    cond = [df[k].eqNullSafe(days[k]) for k in DAY_KEYS]
    return df.join(days, cond, "left_semi")


def dated(df: DataFrame) -> DataFrame:
    """Rows whose year, month and day are all non-NULL."""
    return df.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def unmatched_days(daily_rides: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Ride groups and days the daily join drops, with the trips lost on each.

    side is 'no_date' for a ride group with a NULL date part, 'rides_only'
    for a dated ride day without weather, 'weather_only' for a weather day
    without rides (numtrips NULL).
    """
    rides_days = daily_rides.select(*DAY_KEYS, "numtrips")
    weather_days = dated(daily_weather).select(*DAY_KEYS)
    no_date = rides_days.where(
        F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull()
    ).withColumn("side", F.lit("no_date"))
    rides_only = dated(rides_days).join(weather_days, DAY_KEYS, "left_anti").withColumn("side", F.lit("rides_only"))
    weather_only = (
        weather_days.join(dated(rides_days).select(*DAY_KEYS), DAY_KEYS, "left_anti")
        .withColumn("side", F.lit("weather_only"))
        .withColumn("numtrips", F.lit(None).cast("bigint"))
    )
    cols = [*DAY_KEYS, "side", "numtrips"]
    return no_date.select(*cols).unionByName(rides_only.select(*cols)).unionByName(weather_only.select(*cols))


def station_daily_facts(rides_with_station: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Per start station and day: trips and rounded mean duration next to the day's weather.

    The per-station aggregation runs before the join, with map-side partial
    aggregation, so a station holding a large share of rides is collapsed
    inside each task before the shuffle.
    """
    per_station_day = dated(rides_with_station).groupBy("from_station_id", *DAY_KEYS).agg(
        F.count("tripduration").alias("numtrips"),
        round_half_up(F.avg("tripduration")).alias("avgtrip"),
    )
    weather = daily_weather.select(*DAY_KEYS, "temp", "rain", "clear")
    return join_on_day(per_station_day, weather).select(
        "from_station_id", *DAY_KEYS, "numtrips", "avgtrip", "temp", "rain", "clear"
    )


def _real_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The calendar date of three numbers, NULL if there is none."""
    nought = F.lit(0)
    return F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), nought, nought, nought).cast("date")


def facts_with_last_weather(daily_rides: DataFrame, daily_weather: DataFrame, max_age: int = 3) -> DataFrame:
    """Daily facts in which a day without weather takes the latest earlier one, at most ``max_age`` days old.

    Each weather day is laid out under the few dates that it may serve, so the youngest one of a
    ride day is found by its date instead of by comparing all days with each other.
    """
    ages = F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("weather_age")
    weather = daily_weather.select(F.struct(*[F.col(c) for c in daily_weather.columns if c not in DAY_KEYS]).alias("weather"), _real_date().alias("date"), ages)
    serving = weather.where("date IS NOT NULL").groupBy(F.date_add("date", F.col("weather_age")).alias("date")).agg(
        F.min_by("weather", "weather_age").alias("weather"), F.min("weather_age").alias("weather_age"))
    joined = daily_rides.withColumn("date", _real_date()).join(serving, "date")
    return joined.select(*daily_rides.columns, "weather.*", "weather_age").select(*names(DAILY_FACTS), "weather_age")
