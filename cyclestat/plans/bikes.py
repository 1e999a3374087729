"""Jobs on timed trips, each taking ``(spark, tables_dir)``: where bikes go, stand and are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestat.operators import bikes as B
from cyclestat.operators import facts, sketches, stations
from cyclestat.plans.common import daily_rides_of, daily_weather_of, materialize, trip_records
from cyclestat.sources.tables import new_output_dir, read_raw_table
from cyclestat.sources.trip_csv import ingest_trip_files


def rides_with_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the trip records table with real start and stop times, as one lazy plan."""
    return B.timed_rides(B.with_times(trip_records(spark, tables_dir)))


def timed_rides(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips with real start and stop times, written as a table; unusable records go to a table of their own, with the reason."""
    out_dir = out_dir or new_output_dir(spark, "timed_rides")
    timed = B.with_times(trip_records(spark, tables_dir))
    materialize(spark, timed.where("reason IS NOT NULL").drop("start_time", "stop_time"), "timed_rides", f"{out_dir}/unusable")
    return materialize(spark, B.timed_rides(timed), "timed_rides", f"{out_dir}/rides")


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that were moved between two trips."""
    return B.bike_relocations(rides_with_times(spark, tables_dir))


def bikes_out_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bikes on the road at once in each hour."""
    return B.bikes_out_at_once(rides_with_times(spark, tables_dir))


def station_bike_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at the start of each day."""
    return B.station_bike_need(rides_with_times(spark, tables_dir))


def ridership_totals_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and bikes used at every level from the day to the whole time."""
    return B.ridership_totals(rides_with_times(spark, tables_dir))


def facts_with_last_weather(spark: SparkSession, tables_dir: str, max_age: int = 3) -> DataFrame:
    """Daily facts that also keep ride days without weather, if the station reported up to ``max_age`` days before."""
    return facts.facts_with_last_weather(daily_rides_of(spark, tables_dir), daily_weather_of(spark, tables_dir), max_age)


def bikes_seen_in_both_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes two months have in common, from stored summaries of one row per month."""
    return sketches.bikes_in_both(materialize(spark, sketches.bike_summaries(rides_with_times(spark, tables_dir)), "bike_summaries"))


def station_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations ranked by how much of the flow of bikes passes through them."""
    return stations.flow_rank(rides_with_times(spark, tables_dir))


def small_network_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records of the files of the small network."""
    return ingest_trip_files(read_raw_table(spark, tables_dir, "small_trip_files")).withColumnRenamed("file_name", "source_file")


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names so alike that they may be two spellings of one."""
    return stations.name_variants(small_network_records(spark, tables_dir))


def ridership_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days in which a station's share of all trips stayed the same."""
    return stations.share_runs(B.timed_rides(B.with_times(small_network_records(spark, tables_dir))))
