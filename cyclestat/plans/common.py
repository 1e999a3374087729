"""Shared inputs of the jobs: raw tables and the derived rides, readings and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestat.operators.facts import daily_facts
from cyclestat.operators.rides import clean_rides, daily_rides
from cyclestat.operators.weather import daily_weather
from cyclestat.schemas import DEFAULT_AGE_YEAR, DEFAULT_STATION
from cyclestat.sources.tables import new_output_dir, read_raw_table
from cyclestat.sources.weather_records import readings


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, "trip_records")


def rides_of(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Clean rides of the trip records table."""
    return clean_rides(trip_records(spark, tables_dir), keep)


def readings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings of the weather records table."""
    return readings(read_raw_table(spark, tables_dir, "weather_records"))


def daily_weather_of(spark: SparkSession, tables_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    return daily_weather(readings_of(spark, tables_dir), station)


def daily_rides_of(spark: SparkSession, tables_dir: str, age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    return daily_rides(rides_of(spark, tables_dir), age_year)


def facts_of(spark: SparkSession, tables_dir: str, station: int = DEFAULT_STATION,
             age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """Daily facts of the two raw tables, as one lazy plan."""
    return daily_facts(daily_rides_of(spark, tables_dir, age_year), daily_weather_of(spark, tables_dir, station))


def materialize(spark: SparkSession, df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    Reading the written table cuts the lineage, so later stages and retries
    start from stored data instead of recomputing the whole plan.
    """
    path = path or new_output_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
