"""The two published views and the report lines read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.functions.cells import cell_or_missing, report_title
from cyclestat.operators.facts import broadcast_if_small
from cyclestat.functions.numeric import exact_mean, int_divide, is_one, month_name, total_from_mean, weighted_mean
from cyclestat.schemas import CONDITIONS, MONTHLY_VIEW, REPORT_YEAR, WEATHER_VIEW_CELLS, names


def _month_measures() -> list:
    return [
        weighted_mean("avgtrip", "numtrips").alias("avgtrip"),
        F.sum("numtrips").cast("bigint").alias("numtrips"),
        weighted_mean("avgage", "numtrips").alias("avgage"),
        exact_mean("temp").alias("temp"),
        exact_mean("visibility").alias("visibility"),
        exact_mean("windspeed").alias("windspeed"),
    ]


def monthly_view(daily_facts: DataFrame) -> DataFrame:
    """Per month number, all years merged: name, trip-weighted duration and age, trips, weather.

    Duration and age are the days' rounded means weighted by their trips and
    divided with truncation; a day with NULL age still adds its trips to the
    divisor.  Weather is a plain mean over the month's fact days.
    """
    per_month = daily_facts.groupBy(F.col("month").alias("key")).agg(*_month_measures())
    return per_month.select("key", month_name("key").alias("month"), *names(MONTHLY_VIEW)[2:])


def monthly_view_by_year(daily_facts: DataFrame) -> DataFrame:
    """The monthly view kept apart by year."""
    per_month = daily_facts.groupBy("year", F.col("month").alias("key")).agg(*_month_measures())
    return per_month.select("year", "key", month_name("key").alias("month"), *names(MONTHLY_VIEW)[2:])


def weather_view(daily_facts: DataFrame, year: int | None = None) -> DataFrame:
    """Per year: mean trip duration and trips on days of each condition, keyed 1.

    A day counts in full under each condition it has; ``total<c>`` counts
    trips, ``avg<c>`` is trip-weighted and NULL when there are none.  All
    fourteen measures come from one aggregation pass.
    """
    facts = daily_facts if year is None else daily_facts.where(F.col("year") == year)
    aggs = []
    for c in CONDITIONS:
        total = F.sum(F.when(is_one(c), F.col("numtrips")).otherwise(F.lit(0)))
        weighted = F.sum(F.when(is_one(c), total_from_mean("avgtrip", "numtrips")))
        aggs += [int_divide(weighted, total).alias(f"avg{c}"), total.cast("bigint").alias(f"total{c}")]
    per_year = facts.groupBy("year").agg(*aggs)
    return per_year.select("year", F.lit(1).alias("key"), *WEATHER_VIEW_CELLS)


def format_month_line(view: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """A month view as report text: key, title and the seven cells ('missing' for NULL)."""
    types = {f.name: f.dataType for f in view.schema.fields}
    cells = [cell_or_missing(c, types[c]).alias(c) for c in names(MONTHLY_VIEW)[1:]]
    line = view.select("key", *cells)
    return line.select("key", report_title("month", year).alias("title"), *names(MONTHLY_VIEW)[1:])


def month_report(requests: DataFrame, view: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Each request that names a view key exactly, answered with that month's line as text.

    The view is formatted first (a dozen rows), then matched to requests on
    the key's decimal text: an equi-join with the formatted view broadcast
    after a size check, so requests are neither shuffled nor compared
    pairwise.  Unmatched requests give no row.
    """
    lines = format_month_line(view, year).withColumn("key_text", F.col("key").cast("string")).drop("key")
    lines = broadcast_if_small(lines)
    matched = requests.join(lines, requests["month_num"] == lines["key_text"], "inner")
    return matched.select("request_id", "title", *names(MONTHLY_VIEW)[1:])


def weather_report(store: DataFrame) -> DataFrame:
    """The condition line stored under key 1 as fourteen text cells ('missing' for NULL)."""
    types = {f.name: f.dataType for f in store.schema.fields}
    return store.where(F.col("key") == 1).select(
        *[cell_or_missing(c, types[c]).alias(c) for c in WEATHER_VIEW_CELLS]
    )


def request_outcomes(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Per distinct typed month text: requests, the view key it reaches, first and last time."""
    per_text = requests.groupBy("month_num").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    keys = view.select(F.col("key").alias("matched_key"), F.col("key").cast("string").alias("key_text"))
    joined = per_text.join(keys, per_text["month_num"] == keys["key_text"], "left")
    return joined.select("month_num", "requests", "matched_key", "first_seen", "last_seen")


def view_changes(new_view: DataFrame, old_view: DataFrame) -> DataFrame:
    """Classify every key of either view: added, kept, same or changed (NULL equals NULL)."""
    value_cols = names(MONTHLY_VIEW)[1:]
    new = new_view.select("key", *[F.col(c).alias(f"new_{c}") for c in value_cols])
    old = old_view.select("key", *[F.col(c).alias(f"old_{c}") for c in value_cols])
    both = new.withColumn("_new", F.lit(True)).join(old.withColumn("_old", F.lit(True)), "key", "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "kept")
        .when(same, "same")
        .otherwise("changed")
    )
    return both.select("key", change.alias("change"),
                       F.col("old_numtrips").alias("old_numtrips"), F.col("new_numtrips").alias("new_numtrips"))
