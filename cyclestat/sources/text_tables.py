"""Headerless comma-separated text: the hand-off layout between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.functions.cells import csv_line, value_text
from cyclestat.functions.text import lenient_int


def text_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the columns in order, joined by ','.

    Integers are plain decimal, doubles their shortest round-trip decimal
    ('21.0'), NULL an empty field; values holding a comma, quote or line
    break are quoted with inner quotes doubled, nothing else is quoted.
    """
    cells: list[Column] = [value_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(csv_line(cells).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as text files in a new folder; fails if the folder exists."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless comma-separated text with declared types.

    Fields bind by position; quoted fields are unquoted with doubled quotes
    undone and may span lines; an empty field is NULL.  Text columns keep
    their text; integer columns are cast leniently (decimals truncated,
    bad or out-of-range text NULL); double columns use a safe cast.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    typed = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            typed.append(lenient_int(c).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            typed.append(lenient_int(c, "bigint").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            typed.append(c.alias(f.name))
        else:
            typed.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*typed)
