"""Decoded weather readings rolled up by station day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.functions.numeric import all_clear, exact_mean, majority_flag
from cyclestat.schemas import DAY_KEYS, DEFAULT_STATION, FLAGS

# Missing-value markers some stations send in place of a measurement.
TEMPERATURE_SENTINEL = 9999.9
VISIBILITY_WIND_SENTINEL = 999.9


def filter_station(readings: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Readings of one station."""
    return readings.where(F.col("station") == station)


def _day_measures() -> list:
    return [
        exact_mean("meanTemperature").alias("temp"),
        exact_mean("meanVisibility").alias("visibility"),
        exact_mean("meanWindSpeed").alias("windspeed"),
        *[majority_flag(f).alias(f) for f in FLAGS],
        all_clear(FLAGS).alias("clear"),
    ]


def daily_weather(readings: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """One station's readings per calendar day: three means, six majority flags, ``clear``.

    The three means are exact (:func:`~cyclestat.functions.numeric.exact_mean`),
    so reruns on any partitioning publish the same values.

    A flag is 1 when at least half of the day's non-NULL readings have it;
    ``clear`` tests the unrounded means, so one rainy reading in three makes
    a day neither rainy nor clear.  Sentinel values are averaged in as sent.
    """
    return filter_station(readings, station).groupBy(*DAY_KEYS).agg(*_day_measures())


def daily_weather_all_stations(readings: DataFrame) -> DataFrame:
    """The daily roll-up for every station at once, with the number of readings."""
    return readings.groupBy("station", *DAY_KEYS).agg(
        F.count(F.lit(1)).alias("readings"), *_day_measures()
    )


def station_day_readings(readings: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Per station day: readings, flags with both a 0 and a 1, flags NULL in every reading."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for f in FLAGS:
        aggs += [F.min(f).alias(f"{f}_lo"), F.max(f).alias(f"{f}_hi"), F.count(f).alias(f"{f}_n")]
    per_day = filter_station(readings, station).groupBy(*DAY_KEYS).agg(*aggs)
    split = reduce(lambda a, b: a + b, [
        F.when((F.col(f"{f}_lo") == 0) & (F.col(f"{f}_hi") == 1), 1).otherwise(0) for f in FLAGS
    ])
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(f"{f}_n") == 0, 1).otherwise(0) for f in FLAGS])
    return per_day.select(*DAY_KEYS, "readings", split.cast("int").alias("split_flags"),
                          nulls.cast("int").alias("null_flags"))


def is_sentinel_reading():
    """True when a reading carries a missing-value sentinel in any of its three means."""
    return F.coalesce(
        (F.col("meanTemperature") == TEMPERATURE_SENTINEL)
        | (F.col("meanVisibility") == VISIBILITY_WIND_SENTINEL)
        | (F.col("meanWindSpeed") == VISIBILITY_WIND_SENTINEL),
        F.lit(False),
    )


def sentinel_days(readings: DataFrame, station: int = DEFAULT_STATION) -> DataFrame:
    """Station days with at least one sentinel reading, with sentinel and total reading counts."""
    per_day = filter_station(readings, station).groupBy(*DAY_KEYS).agg(
        F.count(F.when(is_sentinel_reading(), True)).alias("sentinel_readings"),
        F.count(F.lit(1)).alias("readings"),
    )
    return per_day.where(F.col("sentinel_readings") > 0)


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station and year: distinct (month, day) with readings, and the readings.

    Two aggregation levels rather than a distinct count, so that NULL month
    or day parts count as a value and the first level collapses repeats
    map-side.
    """
    per_day = readings.groupBy("station", "year", "month", "day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").cast("bigint").alias("readings")
    )
