"""Trip records to typed rides, and rides to daily ride measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.numeric import age_from_year, round_half_up
from cyclestat.functions.text import all_present, date_part_texts, date_text, lenient_int, present
from cyclestat.schemas import DAY_KEYS, DEFAULT_AGE_YEAR, REQUIRED_TRIP_FIELDS, TRIP_FIELDS


def select_positions(records: DataFrame, positions: dict[int, str]) -> DataFrame:
    """Pick columns by position and name them, e.g. ``{0: 'trip_id', 4: 'tripduration'}``."""
    cols = records.columns
    return records.select(*[F.col(cols[i]).alias(name) for i, name in sorted(positions.items())])


def require_fields(records: DataFrame, fields: list[str] = REQUIRED_TRIP_FIELDS) -> DataFrame:
    """Rows where every named field is non-NULL and non-empty (nothing is trimmed)."""
    return records.where(all_present(fields))


def _emit(df: DataFrame, columns: list) -> DataFrame:
    # Emit the columns through a one-row generator.  The optimizer pushes a
    # filter on generated columns no further down, so a later filter on
    # month or year tests the typed value instead of re-deriving it from the
    # raw text at the scan.
    return df.select(F.inline(F.array(F.struct(*columns))))


def _date_texts(df: DataFrame, carry: list[str]) -> DataFrame:
    # Split into projections that each reference the previous one's columns,
    # so every derived text is computed once per row; the optimizer keeps
    # them apart because collapsing would duplicate string expressions.
    with_date = df.select(*carry, date_text("starttime").alias("date"))
    month_t, day_t, year_t = date_part_texts("date")
    return with_date.select(*carry, "date", month_t.alias("_m"), day_t.alias("_d"), year_t.alias("_y"))


def with_date_parts(df: DataFrame, carry: list[str]) -> DataFrame:
    """``carry`` columns plus ``date`` and the INT ``month``, ``day``, ``year`` of ``starttime``.

    ``date`` is the start text up to its last space; month, day and year are
    the parts of ``A/B/C D`` (greedy from the left) cast leniently.  No
    calendar check is made.
    """
    texts = _date_texts(df, carry)
    return _emit(texts, [
        *[F.col(c) for c in carry], F.col("date"),
        lenient_int("_m").alias("month"), lenient_int("_d").alias("day"), lenient_int("_y").alias("year"),
    ])


def type_rides(complete: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed ride columns (``keep`` columns first) computed from complete raw trip records."""
    keep = list(keep or [])
    raw = [c for c in ("trip_id", "tripduration", "gender", "birthyear") if c not in keep]
    texts = _date_texts(complete, keep + raw)
    return _emit(texts, [
        *[F.col(c) for c in keep], F.col("trip_id"), F.col("date"),
        lenient_int("_m").alias("month"), lenient_int("_d").alias("day"), lenient_int("_y").alias("year"),
        lenient_int("tripduration").alias("tripduration"), F.col("gender"),
        lenient_int("birthyear").alias("birthyear"),
    ])


def clean_rides(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed rides: incomplete trips dropped, start date split as text, numbers cast leniently.

    One row per kept record; repeated records stay.  ``keep`` names raw
    columns to carry in front (e.g. ``source_file``).  The completeness
    filter runs before any cast.
    """
    return type_rides(require_fields(trips), keep)


def incomplete_trips(trips: DataFrame) -> DataFrame:
    """Records the cleaning job drops, with the names of their missing fields in check order."""
    missing = F.concat_ws(
        ",", *[F.when(~F.coalesce(present(c), F.lit(False)), F.lit(c)) for c in REQUIRED_TRIP_FIELDS]
    )
    return trips.where(~all_present(REQUIRED_TRIP_FIELDS)).select(
        "source_file", "trip_id", missing.alias("missing"), *[c for c in trips.columns if c not in ("source_file", "trip_id")]
    )


def dedup_rides(trips: DataFrame) -> DataFrame:
    """Clean rides of the distinct trip records (the twelve fields; source file ignored).

    Equal records are brought together first, so that no task holds the distinct
    records of a whole stretch of the input.
    """
    return clean_rides(trips.select(*TRIP_FIELDS).repartition(*TRIP_FIELDS).distinct())


def corrected_rides(trips: DataFrame) -> DataFrame:
    """Clean rides of each trip's latest version: what the last source file by name says about it.

    Complete records with the same trip id are versions of one trip.  They
    are brought together once; equal ones collapse there, and a version is
    current if no other version of the trip is in a later file.
    """
    return type_rides(latest_versions(require_fields(trips).select(*TRIP_FIELDS, "source_file")), ["source_file"])


def latest_versions(trips: DataFrame) -> DataFrame:
    """The distinct rows of each ``trip_id`` in the last ``source_file``, by name, that holds the trip."""
    latest = F.max("source_file").over(Window.partitionBy("trip_id"))
    versions = trips.repartition("trip_id").distinct().withColumn("latest", latest)
    return versions.where(F.col("source_file").eqNullSafe(F.col("latest"))).drop("latest")


def daily_rides(rides: DataFrame, age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """Per start day: rounded mean duration, trips with a duration, and mean rider age.

    NULL date parts group together.  ``numtrips`` counts non-NULL durations,
    so a ride with an unreadable duration still counts toward ``avgage``.
    """
    return rides.groupBy(*DAY_KEYS).agg(
        round_half_up(F.avg("tripduration")).alias("avgtrip"),
        F.count("tripduration").alias("numtrips"),
        age_from_year(F.avg("birthyear"), age_year).alias("avgage"),
    )
