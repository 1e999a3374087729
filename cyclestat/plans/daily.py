"""Jobs of the daily pipeline and the published views, each taking a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the raw tables it
needs from ``tables_dir`` and returns the result as a DataFrame.  Jobs whose
output other jobs read (rides, daily facts, stores) also write it to a new
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestat.operators import views as V
from cyclestat.plans.common import (
    daily_rides_of, daily_weather_of, facts_of, materialize, rides_of,
)
from cyclestat.schemas import (
    DEFAULT_AGE_YEAR, DEFAULT_STATION, MONTHLY_VIEW, REPORT_YEAR, WEATHER_VIEW, names,
)
from cyclestat.sources import keyed_store
from cyclestat.sources.tables import new_output_dir, read_table


def clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rides of the trip records, written as the rides table the daily jobs read."""
    return materialize(spark, rides_of(spark, tables_dir), "rides")


def daily_weather(spark: SparkSession, tables_dir: str, station: int = DEFAULT_STATION) -> DataFrame:
    """One station's weather per day."""
    return daily_weather_of(spark, tables_dir, station)


def daily_rides(spark: SparkSession, tables_dir: str, age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """Ride measures per start day."""
    return daily_rides_of(spark, tables_dir, age_year)


def daily_facts(spark: SparkSession, tables_dir: str, station: int = DEFAULT_STATION,
                age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """Days with both rides and weather, written as the facts table both views read."""
    return materialize(spark, facts_of(spark, tables_dir, station, age_year), "daily_facts")


def monthly_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip statistics and weather per month number."""
    return V.monthly_view(facts_of(spark, tables_dir))


def monthly_view_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip statistics and weather per year and month."""
    return V.monthly_view_by_year(facts_of(spark, tables_dir))


def weather_view(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Trip statistics per weather condition and year."""
    return V.weather_view(facts_of(spark, tables_dir), year)


def month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month request answered with that month's line of the freshly built view."""
    requests = read_table(spark, tables_dir, "month_requests")
    return V.month_report(requests, V.monthly_view(facts_of(spark, tables_dir)))


def weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored condition line under key 1 as text cells."""
    return V.weather_report(read_table(spark, tables_dir, "stored_weather_view"))


def lookup_month_view(spark: SparkSession, tables_dir: str, key_text: str | None = "7") -> DataFrame:
    """The stored month line whose key text equals ``key_text`` exactly."""
    store = read_table(spark, tables_dir, "stored_month_view").select(*names(MONTHLY_VIEW))
    return keyed_store.lookup(store, key_text)


def month_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users typed into the month form and which month line each text reaches."""
    requests = read_table(spark, tables_dir, "month_requests")
    return V.request_outcomes(requests, V.monthly_view(facts_of(spark, tables_dir)))


def month_view_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh monthly view against the stored one, every key classified."""
    old = read_table(spark, tables_dir, "stored_month_view")
    return V.view_changes(V.monthly_view(facts_of(spark, tables_dir)), old)


def seeded_store(spark: SparkSession, tables_dir: str, table: str, schema, store_path: str | None = None) -> str:
    """Copy a stored view table into a keyed store that holds nothing yet, and return the store's path.

    A store that has lines keeps them, so a restarted job continues where it was.
    """
    store_path = store_path or new_output_dir(spark, table)
    if not keyed_store.is_published(spark, store_path):
        keyed_store.publish(read_table(spark, tables_dir, table).select(*names(schema)), store_path)
    return store_path


def publish_monthly_view(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert the fresh monthly view into a month store seeded from the stored view."""
    store_path = seeded_store(spark, tables_dir, "stored_month_view", MONTHLY_VIEW, store_path)
    keyed_store.publish(V.monthly_view(facts_of(spark, tables_dir)), store_path)
    return keyed_store.read_store(spark, store_path, MONTHLY_VIEW)


def publish_weather_line(spark: SparkSession, facts: DataFrame, store_path: str, year: int | None) -> None:
    """Publish the condition line of ``year`` under key 1; nothing when the year has no facts.

    Several years at once (``year=None`` over multi-year facts) would put
    several lines under key 1 and is refused.
    """
    line = V.weather_view(facts, year).drop("year")
    keyed_store.publish(line, store_path)


def publish_weather_view(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR,
                         store_path: str | None = None) -> DataFrame:
    """Upsert one year's condition line under key 1 into a weather store seeded from the stored line."""
    store_path = seeded_store(spark, tables_dir, "stored_weather_view", WEATHER_VIEW, store_path)
    publish_weather_line(spark, facts_of(spark, tables_dir), store_path, year)
    return keyed_store.read_store(spark, store_path, WEATHER_VIEW)
