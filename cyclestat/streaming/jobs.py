"""Continuous versions of the pipeline on Structured Streaming.

Each job reads its input table as a file stream, keeps its progress and any
aggregation state in a checkpoint folder, and writes with an exactly-once
sink: Spark's file sink (whose metadata log only lists committed files) or
``foreachBatch`` writes keyed by the micro-batch id, which a replayed batch
overwrites instead of repeating.  Running aggregations keep per-key sums and
counts in the state store, without a watermark, so late rows always update
their day or hour; the state has one entry per day or hour, which grows with
the calendar, not with the data.

The ``(spark, tables_dir)`` functions run a job to completion with an
``availableNow`` trigger and return the final output table; pass the same
``out_dir`` again to resume a stopped run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.functions.numeric import clear_from_means, mean_of_parts, sum_parts
from cyclestat.operators.facts import dated
from cyclestat.operators.rides import clean_rides, incomplete_trips
from cyclestat.operators.stations import departure_spells, silences
from cyclestat.operators.views import format_month_line, monthly_view
from cyclestat.plans.daily import seeded_store
from cyclestat.plans.ingest import DAY_STATE, ride_day_sums, ride_measures, rides_from_sums
from cyclestat.schemas import (
    DAILY_FACTS, DAILY_WEATHER, DAY_KEYS, DEFAULT_AGE_YEAR, DEFAULT_STATION, FLAGS, MONTHLY_VIEW, RIDES,
    TRIP_FIELDS, names,
)
from cyclestat.sources import keyed_store
from cyclestat.sources.tables import list_children, new_output_dir, path_is_dir, read_table, table_path
from cyclestat.sources.trip_csv import ingest_trip_files
from cyclestat.sources.versioned_table import VersionedTable
from cyclestat.sources.weather_records import accepted_readings, decode_weather, rejected_records

WEATHER_MEASURES = [("temp", "meanTemperature"), ("visibility", "meanVisibility"), ("windspeed", "meanWindSpeed")]


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet input table of ``tables_dir`` read as a file stream, schema taken from the table.

    A table stored as a folder of files streams its files as they land
    (``max_files`` per micro-batch); a table stored as a single file is one
    micro-batch.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


# Input files per micro-batch of the jobs that hold a batch while they write it out twice.
BATCH_FILES = 64


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Union of the per-micro-batch folders ``path/batch=<id>`` (empty when none was written)."""
    if not [n for n in list_children(spark, path) if n.startswith("batch=")]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*names(schema))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def stream_trip_file_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files: int | None = BATCH_FILES) -> DataFrame:
    """Parse raw trip CSV files as they arrive; each file once, through the exactly-once file sink."""
    out_dir = out_dir or new_output_dir(spark, "stream_trip_file_ingest")
    records = ingest_trip_files(stream_table(spark, tables_dir, "trip_files", max_files))
    run_to_end(records.writeStream.format("parquet").option("path", f"{out_dir}/records"), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/records")


def stream_clean_rides(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files: int | None = BATCH_FILES) -> DataFrame:
    """Clean trip records as they arrive into an append-only rides table, incomplete ones to quarantine."""
    out_dir = out_dir or new_output_dir(spark, "stream_clean_rides")
    rides_path, quarantine_path = f"{out_dir}/rides", f"{out_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(clean_rides(batch), rides_path, batch_id)
        _write_batch(incomplete_trips(batch), quarantine_path, batch_id)
        batch.unpersist()

    source = stream_table(spark, tables_dir, "trip_records", max_files)
    run_to_end(source.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return read_batches(spark, rides_path, RIDES)


def stream_daily_rides(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       age_year: int = DEFAULT_AGE_YEAR, max_files: int | None = None) -> DataFrame:
    """Per-day ride measures kept current as trips arrive, late trips updating their day.

    The state store holds running sums and counts per day; each micro-batch
    emits the days it changed, which are upserted into a versioned table.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_daily_rides")
    table = VersionedTable(spark, f"{out_dir}/day_sums", DAY_STATE)
    sums = ride_day_sums(clean_rides(stream_table(spark, tables_dir, "trip_records", max_files)))
    writer = sums.writeStream.outputMode("update").foreachBatch(lambda b, i: table.upsert(i, b, DAY_KEYS))
    run_to_end(writer, f"{out_dir}/_checkpoint")
    return rides_from_sums(table.read(), age_year)


def stream_decode_weather(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = BATCH_FILES) -> DataFrame:
    """Decode weather records as they arrive; readings and quarantined rejects per micro-batch."""
    out_dir = out_dir or new_output_dir(spark, "stream_decode_weather")
    readings_path, rejects_path = f"{out_dir}/readings", f"{out_dir}/rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(accepted_readings(batch), readings_path, batch_id)
        _write_batch(rejected_records(batch), rejects_path, batch_id)
        batch.unpersist()

    decoded = decode_weather(stream_table(spark, tables_dir, "weather_records", max_files))
    run_to_end(decoded.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    schema = accepted_readings(decode_weather(read_table(spark, tables_dir, "weather_records"))).schema
    return read_batches(spark, readings_path, schema)


# Running-sum state of one station day's weather.
WEATHER_STATE = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in DAY_KEYS]
    + [T.StructField("readings", T.LongType())]
    + [f for name, _ in WEATHER_MEASURES
       for f in (T.StructField(f"{name}_sum", T.DecimalType(38, 18)), T.StructField(f"{name}_wide", T.DoubleType()),
                 T.StructField(f"{name}_n", T.LongType()))]
    + [f for flag in FLAGS
       for f in (T.StructField(f"{flag}_sum", T.LongType()), T.StructField(f"{flag}_n", T.LongType()))]
)


def _measure_sums() -> list:
    aggs = []
    for name, source in WEATHER_MEASURES:
        exact, wide = sum_parts(source)
        aggs += [exact.alias(f"{name}_sum"), wide.alias(f"{name}_wide"), F.count(source).alias(f"{name}_n")]
    return aggs


def _weather_sums() -> list:
    aggs = [F.count(F.lit(1)).alias("readings"), *_measure_sums()]
    for flag in FLAGS:
        aggs += [F.sum(flag).cast("bigint").alias(f"{flag}_sum"), F.count(flag).alias(f"{flag}_n")]
    return aggs


def weather_measures() -> list[Column]:
    """Daily weather as expressions over running sums."""
    def mean(name: str):
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n"))

    flag_means = [mean(f) for f in FLAGS]
    measures = [mean_of_parts(F.col(f"{name}_sum"), F.col(f"{name}_wide"), F.col(f"{name}_n")).alias(name)
                for name, _ in WEATHER_MEASURES]
    flags = [F.floor(m + F.lit(0.5)).cast("int").alias(f) for f, m in zip(FLAGS, flag_means)]
    return [*measures, *flags, clear_from_means(flag_means).alias("clear")]


def weather_from_sums(state: DataFrame) -> DataFrame:
    """Daily weather from running sums; equal to rolling the readings up directly."""
    return state.select(*DAY_KEYS, *weather_measures())


def stream_daily_weather(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         station: int = DEFAULT_STATION, max_files: int | None = None) -> DataFrame:
    """One station's daily weather kept current as readings arrive."""
    out_dir = out_dir or new_output_dir(spark, "stream_daily_weather")
    table = VersionedTable(spark, f"{out_dir}/day_sums", WEATHER_STATE)
    readings = accepted_readings(decode_weather(stream_table(spark, tables_dir, "weather_records", max_files)))
    sums = readings.where(F.col("station") == station).groupBy(*DAY_KEYS).agg(*_weather_sums())
    writer = sums.writeStream.outputMode("update").foreachBatch(lambda b, i: table.upsert(i, b, DAY_KEYS))
    run_to_end(writer, f"{out_dir}/_checkpoint")
    return weather_from_sums(table.read()).select(*names(DAILY_WEATHER))


def _joint_day_sums(spark: SparkSession, tables_dir: str, station: int, max_files: int | None = None) -> DataFrame:
    """Both inputs as one stream of per-day partial sums (a union, then one aggregation)."""
    rides = clean_rides(stream_table(spark, tables_dir, "trip_records", max_files))
    readings = accepted_readings(decode_weather(stream_table(spark, tables_dir, "weather_records", max_files)))
    readings = readings.where(F.col("station") == station)
    ride_cols = {"tripduration": "double", "birthyear": "double"}
    weather_cols = {source: "double" for _, source in WEATHER_MEASURES} | {f: "double" for f in FLAGS}

    def shape(df: DataFrame, side: str, present: dict[str, str]) -> DataFrame:
        cols = [F.col(k) for k in DAY_KEYS] + [F.lit(side).alias("side")]
        for c, t in (ride_cols | weather_cols).items():
            cols.append(F.col(c).cast(t).alias(c) if c in present else F.lit(None).cast(t).alias(c))
        return df.select(*cols)

    both = shape(rides, "ride", ride_cols).unionByName(shape(readings, "weather", weather_cols))
    is_ride, is_weather = F.col("side") == "ride", F.col("side") == "weather"
    aggs = [
        F.sum("tripduration").cast("bigint").alias("trip_sum"), F.count("tripduration").alias("trip_n"),
        F.sum("birthyear").cast("bigint").alias("born_sum"), F.count("birthyear").alias("born_n"),
        F.count(F.when(is_ride, True)).alias("ride_rows"), F.count(F.when(is_weather, True)).alias("readings"),
    ]
    aggs += _measure_sums()
    for flag in FLAGS:
        aggs += [F.sum(flag).cast("bigint").alias(f"{flag}_sum"), F.count(flag).alias(f"{flag}_n")]
    return both.groupBy(*DAY_KEYS).agg(*aggs)


def facts_from_state(state: DataFrame, age_year: int) -> DataFrame:
    """Daily facts of the days whose state has both rides and readings and no NULL date part."""
    both = dated(state).where((F.col("ride_rows") > 0) & (F.col("readings") > 0))
    return both.select(*DAY_KEYS, *ride_measures(age_year), *weather_measures())


def _facts_updater(facts_table: VersionedTable, age_year: int, after=None):
    def update(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        facts_table.upsert(batch_id, facts_from_state(changed, age_year), DAY_KEYS)
        if after is not None:
            after(changed, batch_id)
        changed.unpersist()
    return update


def stream_daily_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       station: int = DEFAULT_STATION, age_year: int = DEFAULT_AGE_YEAR,
                       max_files: int | None = None) -> DataFrame:
    """Daily facts kept current as trips and weather stream in, a day appearing once both sides exist.

    Both inputs feed one streaming aggregation of per-day sums (a stream
    union), so the two sides of a day live in one state entry and no
    stream-stream join is needed; each micro-batch recomputes the changed
    days and upserts them into the facts table.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_daily_facts")
    facts_table = VersionedTable(spark, f"{out_dir}/daily_facts", DAILY_FACTS)
    sums = _joint_day_sums(spark, tables_dir, station, max_files)
    writer = sums.writeStream.outputMode("update").foreachBatch(_facts_updater(facts_table, age_year))
    run_to_end(writer, f"{out_dir}/_checkpoint")
    return facts_table.read()


def stream_monthly_view_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                store_path: str | None = None, station: int = DEFAULT_STATION,
                                age_year: int = DEFAULT_AGE_YEAR, max_files: int | None = None) -> DataFrame:
    """Keep the month store current while trips and weather stream in, upserting changed months.

    After each micro-batch updates the daily facts, the months of the
    changed days are recomputed from the facts table (one row per day) and
    those whose line differs from the store are published.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_monthly_view_publish")
    store_path = store_path or seeded_store(spark, tables_dir, "stored_month_view", MONTHLY_VIEW,
                                            f"{out_dir}/month_store")
    facts_table = VersionedTable(spark, f"{out_dir}/daily_facts", DAILY_FACTS)

    def publish_changed_months(changed: DataFrame, batch_id: int) -> None:
        months = dated(changed).select(F.col("month").alias("key")).distinct()
        fresh = monthly_view(facts_table.read()).join(months, "key", "left_semi")
        current = keyed_store.read_store(spark, store_path, MONTHLY_VIEW)
        cond = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(current[c]) for c in names(MONTHLY_VIEW)])
        keyed_store.publish(fresh.join(current, cond, "left_anti"), store_path)

    sums = _joint_day_sums(spark, tables_dir, station, max_files)
    updater = _facts_updater(facts_table, age_year, after=publish_changed_months)
    run_to_end(sums.writeStream.outputMode("update").foreachBatch(updater), f"{out_dir}/_checkpoint")
    return keyed_store.read_store(spark, store_path, MONTHLY_VIEW)


def stream_month_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Answer month requests as they arrive against the stored month view (a stream-static join)."""
    out_dir = out_dir or new_output_dir(spark, "stream_month_reports")
    store = read_table(spark, tables_dir, "stored_month_view").select(*names(MONTHLY_VIEW))
    lines = format_month_line(store).withColumn("key_text", F.col("key").cast("string")).drop("key")
    requests = stream_table(spark, tables_dir, "month_requests", max_files)
    answered = requests.join(lines, requests["month_num"] == lines["key_text"], "inner").select(
        "request_id", "title", *names(MONTHLY_VIEW)[1:]
    )
    run_to_end(answered.writeStream.format("parquet").option("path", f"{out_dir}/reports"), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/reports")


# Month texts the report form accepts as a valid month.
VALID_MONTH_TEXTS = [str(m) for m in range(1, 13)]

HOURLY = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("valid", T.LongType()),
])


def stream_request_counts_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Requests and valid-month requests per UTC hour, late rows updating hours already emitted.

    No watermark: every row counts however late, and the state holds one
    entry per hour of the calendar.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_request_counts_hourly")
    table = VersionedTable(spark, f"{out_dir}/hours", HOURLY)
    requests = stream_table(spark, tables_dir, "month_requests", max_files)
    counts = requests.groupBy(F.window("received_at", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("month_num").isin(VALID_MONTH_TEXTS), True)).alias("valid"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: table.upsert(i, b, ["hour_start"]))
    run_to_end(writer, f"{out_dir}/_checkpoint")
    return table.read()


def stream_dedup_trip_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Drop exact re-deliveries of trip records, however far apart the copies arrive.

    Records are equal if all thirteen columns are, NULL equal to NULL.  The
    written records are the memory of what was seen: each micro-batch drops
    its own copies and those of earlier batches by a join, so that no
    executor has to hold all distinct records.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_dedup_trip_records")
    path, key = f"{out_dir}/records", [*TRIP_FIELDS, "source_file"]
    records = stream_table(spark, tables_dir, "trip_records", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.repartition(*key).dropDuplicates(key)
        earlier = [f"{path}/{name}" for name in list_children(spark, path) if name.startswith("batch=") and int(name[6:]) < batch_id]
        if earlier:
            seen = spark.read.schema(records.schema).parquet(*earlier).select(*[F.col(c).alias(f"_{c}") for c in key])
            fresh = fresh.join(seen, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left_anti")
        _write_batch(fresh, path, batch_id)

    run_to_end(records.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return read_batches(spark, path, records.schema)


SPELLS = T.StructType([
    T.StructField("from_station_id", T.StringType()),
    *(T.StructField(name, T.TimestampNTZType()) for name in ("stretch", "first", "last")),
])
SILENCES = T.StructType([
    T.StructField("from_station_id", T.StringType()),
    *(T.StructField(name, T.TimestampNTZType()) for name in ("silent_since", "resumed_at")),
])


def stream_silent_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           limit_hours: int = 24, max_files: int | None = None) -> DataFrame:
    """Alerts for stations without a departure for ``limit_hours``, renewed with every micro-batch.

    The state holds the first and last departure per station and stretch of
    that length.  It has no watermark: a trip that arrives late, however late,
    corrects the alerts of its station.  An alert stands from the first
    micro-batch in which the station is silent and gets ``resumed_at`` later.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_silent_stations")
    spells, alerts = VersionedTable(spark, f"{out_dir}/spells", SPELLS), VersionedTable(spark, f"{out_dir}/alerts", SILENCES)

    def update(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        spells.upsert(batch_id, changed, ["from_station_id", "stretch"])
        alerts.write(batch_id, silences(spells.read(before=batch_id + 1), limit_hours))
        changed.unpersist()

    changes = departure_spells(stream_table(spark, tables_dir, "trip_records", max_files), limit_hours)
    run_to_end(changes.writeStream.outputMode("update").foreachBatch(update), f"{out_dir}/_checkpoint")
    return alerts.read()
