"""Trip export CSV files: raw file bodies to positional text records.

A trip export is comma-separated text with one header line per file.  Fields
may be double-quoted, with inner quotes doubled and commas or line breaks
inside.  Records bind by position, never by header name: header wording
differs between exports.

Two inputs are supported:

* a table of whole files (``file_name``, ``body``), parsed with
  :func:`parse_trip_files` -- in parallel across Spark tasks, each of which
  holds the records of a few thousand lines at a time; a file is the unit of
  work, as in any multi-line CSV reader;
* CSV files in a folder, streamed by Spark's own reader, so that a file may be
  larger than memory (:func:`read_trip_csv`).
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.schemas import TRIP_FIELDS

csv.field_size_limit(2**31 - 1)

PARSED_RECORD = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in TRIP_FIELDS]
    + [T.StructField("header", T.StringType())]
)

# Records that a task holds before it hands them on.
_BATCH_RECORDS = 4096
_BOM = "﻿"


def iter_records(body: str) -> Iterator[list[str]]:
    """CSV records of one file body; blank lines give no record and a leading BOM is dropped.

    Lines end in LF or CRLF.  A CR anywhere else is data, but Python's reader
    would end the record there, so it is read under another character.
    """
    if body.startswith(_BOM):
        body = body[1:]
    lone, stand_in = re.search(r"\r(?!\n)", body), ""
    if lone:
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
        body = re.sub(r"\r(?!\n)", stand_in, body)
    reader = csv.reader(io.StringIO(body, newline=""), delimiter=",", quotechar='"', doublequote=True)
    for record in reader:
        if record:
            yield [field.replace(stand_in, "\r") for field in record] if lone else record


def split_records(body: str) -> list[list[str]]:
    """All records of :func:`iter_records`."""
    return list(iter_records(body))


def _parse_batches(batches):
    width = len(TRIP_FIELDS)
    arrow_schema = pa.schema(
        [("file_name", pa.string()), ("record_no", pa.int64()), ("n_fields", pa.int32())]
        + [(name, pa.string()) for name in TRIP_FIELDS]
        + [("header", pa.string())]
    )

    def rows(name, body):
        records = iter_records(body) if body is not None else iter(())
        # A file without any record still reports itself, with no header.
        header = next(records, None)
        yield (name, 0, len(header or []), *[None] * width, None if header is None else ",".join(header))
        for i, record in enumerate(records, 1):
            yield (name, i, len(record), *record[:width], *[None] * (width - len(record)), None)

    for batch in batches:
        files = (row for name, body in zip(batch.column("file_name"), batch.column("body")) for row in rows(name.as_py(), body.as_py()))
        for some in batched(files, _BATCH_RECORDS):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema)


def parse_trip_files(trip_files: DataFrame) -> DataFrame:
    """Every CSV record of every file, headers included (``record_no`` 0).

    Output: ``file_name``, ``record_no`` (0 is the header), ``n_fields``, the
    twelve trip fields by position (NULL past the end of a short record,
    fields past the twelfth dropped; NULL on the header row) and ``header``
    (the header's fields joined by ',', only on row 0).
    """
    return trip_files.select("file_name", "body").mapInArrow(_parse_batches, PARSED_RECORD)


def ingest_trip_files(trip_files: DataFrame) -> DataFrame:
    """Data records of the files as positional text, the header of each file skipped."""
    parsed = parse_trip_files(trip_files)
    return parsed.where(F.col("record_no") > 0).select("file_name", *TRIP_FIELDS)


def header_audit(trip_files: DataFrame) -> DataFrame:
    """Per file: header text and width, record count, short and long records."""
    parsed = parse_trip_files(trip_files)
    is_data = F.col("record_no") > 0
    return parsed.groupBy("file_name").agg(
        F.max(F.when(~is_data, F.col("header"))).alias("header"),
        F.max(F.when(~is_data, F.col("n_fields"))).cast("int").alias("header_fields"),
        F.count(F.when(is_data, True)).alias("records"),
        F.count(F.when(is_data & (F.col("n_fields") < len(TRIP_FIELDS)), True)).alias("short"),
        F.count(F.when(is_data & (F.col("n_fields") > len(TRIP_FIELDS)), True)).alias("long"),
    )


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Trip CSV files matched by ``path`` (a folder or a pattern such as ``trips/*2014*.csv``), fields bound by position.

    Each file is streamed by one task.  Lines end in LF or CRLF; a CR anywhere
    else is data, so the reader splits at LF only and the CR before it is taken
    off the last field here.  As in a table of whole files, an empty field is
    an empty text, and only fields past the end of a short record are NULL.
    """
    # The reader gives the text of a record only where it has not one value for each field.
    names = [*TRIP_FIELDS, "record"]
    rows = (
        spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
        .option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("columnPruning", False)
        .option("columnNameOfCorruptRecord", "record")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    separators = F.regexp_replace(F.regexp_replace("record", '"[^"]*"', ""), "[^,]", "")
    width = F.when(F.col("record").isNull(), len(TRIP_FIELDS)).otherwise(F.length(separators) + 1)
    fields = []
    for place, name in enumerate(TRIP_FIELDS, 1):
        value = F.coalesce(F.col(name), F.lit(""))
        ended = (F.col("width") == place) & value.endswith("\r")
        fields.append(F.when(ended, value.substr(F.lit(1), F.length(value) - 1)).when(F.col("width") >= place, value).alias(name))
    blank = (F.col("width") == 1) & (F.col(TRIP_FIELDS[0]) == "\r")
    return rows.withColumn("width", width).where(~F.coalesce(blank, F.lit(False))).select(*fields)
