"""Ingest, export and incremental jobs, each taking ``(spark, tables_dir)``.

Outputs are written to new folders under the session's shared folder
(``spark.checkpoint.dir``) unless a path is given.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.operators.facts import daily_facts as join_facts
from cyclestat.operators.rides import clean_rides, corrected_rides as latest_rides, daily_rides, incomplete_trips
from cyclestat.operators.views import monthly_view, weather_view
from cyclestat.operators.weather import daily_weather
from cyclestat.plans.daily import publish_weather_line, seeded_store
from cyclestat.plans.common import daily_weather_of, facts_of, materialize, rides_of, trip_records
from cyclestat.functions.numeric import age_from_year, round_half_up
from cyclestat.schemas import (
    DAILY_FACTS, DAY_KEYS, DEFAULT_AGE_YEAR, DEFAULT_STATION, MONTHLY_VIEW, RIDES, WEATHER_VIEW, names,
)
from cyclestat.sources import keyed_store, text_tables, trip_csv
from cyclestat.sources.tables import list_children, new_output_dir, read_raw_table, spread, write_text_file
from cyclestat.sources.versioned_table import VersionedTable
from cyclestat.sources.weather_records import accepted_readings, decode_weather, rejected_records

log = logging.getLogger(__name__)


def ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip CSV files as positional text records, one header skipped per file."""
    return trip_csv.ingest_trip_files(read_raw_table(spark, tables_dir, "trip_files"))


def clean_rides_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip CSV files to typed rides, written as the rides table."""
    records = trip_csv.ingest_trip_files(read_raw_table(spark, tables_dir, "trip_files"))
    return materialize(spark, clean_rides(records), "rides_from_files")


def corrected_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides after corrections, written as a rides table: of a trip exported again only the latest version counts."""
    return materialize(spark, latest_rides(trip_records(spark, tables_dir)), "corrected_rides")


def clean_rides_from_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Trip CSV files of a folder (or glob) to typed rides, written as the rides table.

    Fields are bound by position, one header is skipped per file; quoted
    fields may span lines.
    """
    records = trip_csv.read_trip_csv(spark, csv_path)
    return materialize(spark, clean_rides(records), "rides_from_csv", out_dir)


def decode_weather_sequence_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Weather records stored as Hadoop SequenceFiles to typed readings, rejects quarantined."""
    from cyclestat.sources.sequence_files import read_weather_sequence_files

    raw = spread(read_weather_sequence_files(spark, path))
    readings, _ = decode_to_tables(spark, raw, out_dir or new_output_dir(spark, "decode_weather"))
    return readings


def trip_file_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header wording and width, record counts, short and long records per raw file."""
    return trip_csv.header_audit(read_raw_table(spark, tables_dir, "trip_files"))


def incomplete_trip_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trip records missing a required field, written whole to a quarantine table.

    Returns source file, trip id and the missing fields of each.
    """
    quarantine = materialize(spark, incomplete_trips(trip_records(spark, tables_dir)), "trip_quarantine", out_dir)
    return quarantine.select("source_file", "trip_id", "missing")


def decode_to_tables(spark: SparkSession, weather_records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode weather records once; write readings, the quarantine of rejected records and a report.

    Returns (readings, rejects) read back from ``out_dir/readings`` and
    ``out_dir/weather_rejects``; ``out_dir/decode_report`` holds the number
    of rejected records per reason, and the total is logged.
    """
    decoded = materialize(spark, decode_weather(weather_records), "weather_decoded", f"{out_dir}/weather_decoded")
    rejects = materialize(spark, rejected_records(decoded), "weather_rejects", f"{out_dir}/weather_rejects")
    readings = materialize(spark, accepted_readings(decoded), "readings", f"{out_dir}/readings")
    report = materialize(spark, rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("records")),
                         "decode_report", f"{out_dir}/decode_report")
    log.warning("weather decoding rejected %d records", report.agg(F.sum("records")).first()[0] or 0)
    return readings, rejects


def decode_weather_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Binary weather records to typed readings; unreadable records go to a quarantine table."""
    readings, _ = decode_to_tables(spark, read_raw_table(spark, tables_dir, "weather_records"),
                                   out_dir or new_output_dir(spark, "decode_weather"))
    return readings


def weather_decode_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weather records that cannot be decoded, with the reason and payload size."""
    out_dir = out_dir or new_output_dir(spark, "weather_rejects")
    decoded = decode_weather(read_raw_table(spark, tables_dir, "weather_records"))
    return materialize(spark, rejected_records(decoded), "weather_rejects", out_dir)


def export_rides_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rides as headerless comma-separated lines, written to a new text folder.

    Fails rather than overwrite an existing folder.
    """
    out_dir = out_dir or new_output_dir(spark, "rides_text")
    rides = materialize(spark, rides_of(spark, tables_dir), "rides")
    lines = text_tables.text_lines(rides.select(*names(RIDES)))
    text_tables.write_lines(lines, out_dir)
    return lines


def reload_rides_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rides exported as text and read back with declared types."""
    out_dir = out_dir or new_output_dir(spark, "rides_text")
    export_rides_text(spark, tables_dir, out_dir)
    return text_tables.read_delimited(spark, out_dir, RIDES)


def export_daily_facts_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily facts as headerless comma-separated lines, written to a new text folder."""
    out_dir = out_dir or new_output_dir(spark, "daily_facts_text")
    facts = materialize(spark, facts_of(spark, tables_dir), "daily_facts")
    lines = text_tables.text_lines(facts.select(*names(DAILY_FACTS)))
    text_tables.write_lines(lines, out_dir)
    return spark.read.text(out_dir).withColumnRenamed("value", "line")


def facts_from_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily facts read back from the text lines that the daily job hands over."""
    out_dir = out_dir or new_output_dir(spark, "daily_facts_text")
    export_daily_facts_text(spark, tables_dir, out_dir)
    return text_tables.read_delimited(spark, out_dir, DAILY_FACTS)


def monthly_view_from_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly view built from the daily facts text alone."""
    return monthly_view(facts_from_text(spark, tables_dir, out_dir))


def weather_view_from_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weather-condition view built from the daily facts text alone."""
    return weather_view(facts_from_text(spark, tables_dir, out_dir))


def name_matches(column: str, pattern: str) -> Column:
    """Whether a whole file name fits ``pattern``, where ``*`` stands for any run of characters; NULL is an empty name."""
    for special in ("\\", "%", "_"):
        pattern = pattern.replace(special, "\\" + special)
    return F.coalesce(column, F.lit("")).like(pattern.replace("*", "%"))


def year_views_from_files(spark: SparkSession, tables_dir: str, pattern: str = "Trips_2014*", out_dir: str | None = None,
                          station: int = DEFAULT_STATION, age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """The whole application on the raw trip files whose name fits ``pattern``, down to the monthly view.

    Writes, under ``out_dir``, the rides, the daily facts as text lines and the
    weather-condition view of the same facts.
    """
    out_dir = out_dir or new_output_dir(spark, "year_views")
    files = read_raw_table(spark, tables_dir, "trip_files").where(name_matches("file_name", pattern))
    rides = materialize(spark, clean_rides(trip_csv.ingest_trip_files(files)), "rides", f"{out_dir}/rides")
    facts = join_facts(daily_rides(rides, age_year), daily_weather_of(spark, tables_dir, station))
    text_tables.write_lines(text_tables.text_lines(facts.select(*names(DAILY_FACTS))), f"{out_dir}/daily_facts_text")
    facts = text_tables.read_delimited(spark, f"{out_dir}/daily_facts_text", DAILY_FACTS)
    materialize(spark, weather_view(facts), "weather_view", f"{out_dir}/weather_view")
    return monthly_view(facts)


def _source_files(trips: DataFrame) -> list[str]:
    # The list of source file names (one entry per export file) steers the batches.
    return sorted(r["source_file"] for r in trips.select("source_file").distinct().collect())


def _chunks(items: list[str], batches: int) -> list[list[str]]:
    if not items:
        return []
    size = -(-len(items) // max(1, batches))
    return [items[i:i + size] for i in range(0, len(items), size)]


RESUMED_RIDES = T.StructType([T.StructField("source_file", T.StringType())] + RIDES.fields)


def clean_by_source_file(spark: SparkSession, trips: DataFrame, out_dir: str, batches: int = 8,
                         stop_after: int | None = None) -> DataFrame:
    """Clean trip records in batches of whole source files, resumable after a stop.

    Files listed in ``out_dir/_ledger`` are finished and skipped.  The rest
    are split into at most ``batches`` batches; each batch is written with
    dynamic partition overwrite partitioned by ``source_file`` and then
    recorded in the ledger.  A batch interrupted before its ledger entry is
    simply rewritten on the next run, replacing any of its partitions that
    were already committed, so no file's rows are ever kept twice.
    ``stop_after`` ends the run after that many batches (to stage a stop).
    """
    ledger, data = f"{out_dir}/_ledger", f"{out_dir}/rides"
    done: set[str] = set()
    if list_children(spark, ledger):
        done = {r["value"] for r in spark.read.text(ledger).collect()}
    todo = [f for f in _source_files(trips) if f not in done]
    for i, batch in enumerate(_chunks(todo, batches)):
        if stop_after is not None and i >= stop_after:
            break
        rides = clean_rides(trips.where(F.col("source_file").isin(batch)), keep=["source_file"])
        # A task writes few source files, and a large one is split over several tasks.
        (rides.hint("rebalance", F.col("source_file")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(data))
        write_text_file(spark, f"{ledger}/{uuid.uuid4().hex}.txt", "\n".join(batch) + "\n")
    if not list_children(spark, data):
        return spark.createDataFrame([], RESUMED_RIDES)
    return spark.read.schema(RESUMED_RIDES).parquet(data).select(*names(RESUMED_RIDES))


def resume_trip_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 8,
                       stop_after: int | None = None) -> DataFrame:
    """Clean rides with their source file, file by file, finishing an earlier stopped run in ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "resume_trip_ingest")
    return clean_by_source_file(spark, trip_records(spark, tables_dir), out_dir, batches, stop_after)


DAY_STATE = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in DAY_KEYS]
    + [T.StructField("trip_sum", T.LongType()), T.StructField("trip_n", T.LongType()),
       T.StructField("born_sum", T.LongType()), T.StructField("born_n", T.LongType())]
)


def ride_day_sums(rides: DataFrame) -> DataFrame:
    """Per start day: running-sum state of durations and birth years (sums and counts)."""
    return rides.groupBy(*DAY_KEYS).agg(
        F.sum("tripduration").cast("bigint").alias("trip_sum"), F.count("tripduration").alias("trip_n"),
        F.sum("birthyear").cast("bigint").alias("born_sum"), F.count("birthyear").alias("born_n"),
    )


def ride_measures(age_year: int = DEFAULT_AGE_YEAR) -> list[Column]:
    """Daily ride measures as expressions over running sums."""
    trip_mean = F.when(F.col("trip_n") > 0, F.col("trip_sum").cast("double") / F.col("trip_n"))
    born_mean = F.when(F.col("born_n") > 0, F.col("born_sum").cast("double") / F.col("born_n"))
    return [round_half_up(trip_mean).alias("avgtrip"), F.col("trip_n").alias("numtrips"),
            age_from_year(born_mean, age_year).alias("avgage")]


def rides_from_sums(state: DataFrame, age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """Daily ride measures from running sums; equal to rolling the rides up directly."""
    return state.select(*DAY_KEYS, *ride_measures(age_year))


def merge_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-day sums of ``delta`` into ``state`` (days compared NULL-safe)."""
    cond = [state[k].eqNullSafe(delta[k]) for k in DAY_KEYS]
    joined = state.alias("s").join(delta.alias("d"), cond, "full_outer")
    sums = [(F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("bigint").alias(c)
            for c in ("trip_sum", "trip_n", "born_sum", "born_n")]
    # A NULL key part is taken from whichever side has the row.
    present_s = F.col("s.trip_n").isNotNull()
    keys = [F.when(present_s, F.col(f"s.{k}")).otherwise(F.col(f"d.{k}")).alias(k) for k in DAY_KEYS]
    return joined.select(*keys, *sums)


def merge_daily_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 4,
                      station: int = DEFAULT_STATION, age_year: int = DEFAULT_AGE_YEAR) -> DataFrame:
    """Keep the daily facts current as trip files arrive, recomputing only touched days.

    Source files are taken in name order in ``batches`` groups.  Per-day
    running sums of the rides seen so far are kept as a versioned state
    table, so earlier files are never reread; after each group the days it
    touched are recomputed from that state, joined to the day's weather and
    upserted into the versioned facts table.  A later run with the same
    ``out_dir`` merges only files that are new: a ledger names those merged
    with each version, and a version without an entry is written again.
    """
    out_dir = out_dir or new_output_dir(spark, "merge_daily_facts")
    trips = trip_records(spark, tables_dir)
    run_dir, ledger = f"{out_dir}/run={uuid.uuid4().hex}", f"{out_dir}/_ledger"
    entries = list_children(spark, ledger)
    merged = {row["value"] for row in spark.read.text(ledger).collect()} if entries else set()
    next_version = max((int(name.removesuffix(".txt")) for name in entries), default=0) + 1
    weather = materialize(spark, daily_weather_of(spark, tables_dir, station), "daily_weather", f"{run_dir}/daily_weather")
    state_table = VersionedTable(spark, f"{out_dir}/day_state", DAY_STATE)
    facts_table = VersionedTable(spark, f"{out_dir}/daily_facts", DAILY_FACTS)
    waiting = [name for name in _source_files(trips) if name not in merged]
    for version, batch in enumerate(_chunks(waiting, batches), start=next_version):
        delta = ride_day_sums(clean_rides(trips.where(F.col("source_file").isin(batch))))
        delta = materialize(spark, delta, "day_delta", f"{run_dir}/delta/v={version:012d}")
        state_table.write(version, merge_state(state_table.read(before=version), delta))
        state = state_table.read(before=version + 1)
        touched = state.join(delta.select(*DAY_KEYS), [state[k].eqNullSafe(delta[k]) for k in DAY_KEYS], "left_semi")
        updates = join_facts(rides_from_sums(touched, age_year), weather)
        facts_table.upsert(version, updates, DAY_KEYS)
        write_text_file(spark, f"{ledger}/{version:012d}.txt", "\n".join(batch) + "\n")
    return facts_table.read()


def refresh_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  station: int = DEFAULT_STATION, age_year: int = DEFAULT_AGE_YEAR, weather_year: int = 2014,
                  month_store: str | None = None, weather_store: str | None = None) -> DataFrame:
    """The whole application run, from raw trips and binary weather to both published views.

    Writes, under ``out_dir``: the rides table, the decoded readings and the
    quarantine of rejected weather records, and the daily facts; then
    publishes the monthly view into the month store and the condition line
    of ``weather_year`` under key 1 into the weather store.  Stores default
    to folders in ``out_dir``, seeded from the stored views of ``tables_dir``
    when new.  Each run writes its tables to a folder of its own,
    ``out_dir/run=<id>``.  Returns the month store.  Rerunning on the same
    input changes nothing in the stores.
    """
    out_dir = out_dir or new_output_dir(spark, "refresh_views")
    run_dir = f"{out_dir}/run={uuid.uuid4().hex}"
    rides = materialize(spark, clean_rides(trip_records(spark, tables_dir)), "rides", f"{run_dir}/rides")
    readings, _ = decode_to_tables(spark, read_raw_table(spark, tables_dir, "weather_records"), run_dir)
    facts = join_facts(daily_rides(rides, age_year), daily_weather(readings, station))
    facts = materialize(spark, facts, "daily_facts", f"{run_dir}/daily_facts")
    month_store = month_store or seeded_store(spark, tables_dir, "stored_month_view", MONTHLY_VIEW,
                                              f"{out_dir}/month_store")
    weather_store = weather_store or seeded_store(spark, tables_dir, "stored_weather_view", WEATHER_VIEW,
                                                  f"{out_dir}/weather_store")
    keyed_store.publish(monthly_view(facts), month_store)
    publish_weather_line(spark, facts, weather_store, weather_year)
    return keyed_store.read_store(spark, month_store, MONTHLY_VIEW)
