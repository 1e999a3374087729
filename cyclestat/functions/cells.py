"""Text rendering of values for reports and comma-separated exports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "missing"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shortest_decimal(x: float) -> str:
    """Shortest text that reads back as the same double, in positional form."""
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return np.format_float_positional(x, unique=True, trim="0")


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal text of a DOUBLE, never in exponent form ('21.0').

    The JVM's double-to-string switches to exponents at 1e7 and is not always
    shortest on Java 17, so this runs in Python; callers apply it to small
    results (views, daily facts), not to raw rows.
    """
    out = [None if pd.isna(v) else shortest_decimal(float(v)) for v in values]
    return pd.Series(out, dtype=object)


def value_text(c: Column | str, data_type: T.DataType) -> Column:
    """Plain text of a value: integers in decimal, doubles via :func:`double_text`."""
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def cell_or_missing(c: Column | str, data_type: T.DataType) -> Column:
    """Report cell: the value as text, or 'missing' where it is NULL."""
    return F.coalesce(value_text(c, data_type), F.lit(MISSING))


def report_title(month_cell: Column | str, year: int) -> Column:
    """Month cell followed by the report year, e.g. 'July 2014'."""
    return F.concat(_col(month_cell), F.lit(f" {year}"))


def csv_field(c: Column | str) -> Column:
    """One field of a comma-separated line.

    NULL becomes the empty field; a value holding a comma, a double quote or
    a line break is quoted with inner quotes doubled; nothing else is quoted.
    """
    c = _col(c)
    needs_quotes = c.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))


def csv_line(cols: list[Column]) -> Column:
    """Fields joined by ',' with :func:`csv_field` quoting."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
