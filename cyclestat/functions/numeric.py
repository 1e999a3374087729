"""Arithmetic rules of the daily and monthly roll-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclestat.schemas import MONTH_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: Column | str) -> Column:
    """Nearest integer as BIGINT, ties toward positive infinity (-2.5 -> -2)."""
    return F.floor(_col(x) + F.lit(0.5)).cast("bigint")


def int_divide(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero; NULL for a NULL or zero divisor.

    Spark's ``div`` truncates like this but raises on zero under ANSI mode,
    so the divisor is tested first.
    """
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a, b)).cast("bigint")


def age_from_year(mean_birthyear: Column | str, age_year: int) -> Column:
    """Age year minus the rounded mean birth year (round first, then subtract)."""
    return F.lit(age_year).cast("bigint") - round_half_up(mean_birthyear)


def total_from_mean(mean: Column | str, n: Column | str) -> Column:
    """Daily mean times its trip count, widened to DECIMAL(38,0) so sums never wrap."""
    return _col(mean).cast("decimal(38,0)") * _col(n).cast("decimal(38,0)")


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: sum(value * weight) div sum(weight), truncated; NULL for zero weight."""
    return int_divide(F.sum(total_from_mean(value, weight)), F.sum(_col(weight).cast("decimal(38,0)")))


# Exact decimal type the weather means are summed in, and the size up to which a value takes part.
MEAN_DECIMAL = "decimal(38,18)"
_EXACT_BELOW = 1e12


def sum_parts(x: Column | str) -> tuple[Column, Column]:
    """Aggregates: the sum of a DOUBLE column in two parts.

    The first adds up, as decimals and so independently of row order, all
    values below 1e12; the second adds up the others, NaN and infinities
    included, as doubles (NULL when there are none).
    """
    x = _col(x)
    exact = F.abs(x) < _EXACT_BELOW
    return F.sum(F.when(exact, x.cast(MEAN_DECIMAL))), F.sum(F.when(~exact, x))


def mean_of_parts(exact: Column, rest: Column, count: Column) -> Column:
    """The mean from both parts of a sum and the number of values, as DOUBLE; NULL for a zero count."""
    wide = (F.coalesce(exact.cast("double"), F.lit(0.0)) + rest) / F.nullif(count, F.lit(0))
    return F.when(rest.isNull(), F.try_divide(exact, count.cast("decimal(20,0)")).cast("double")).otherwise(wide)


def exact_mean(x: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values of a DOUBLE column, the same on any partitioning.

    Floating-point sums depend on the order rows are added in, so the same
    data spread over different tasks can give means differing in the last
    bits; summing decimals makes every run give the same double.
    """
    x = _col(x)
    return mean_of_parts(*sum_parts(x), F.count(x))


def majority_flag(flag: Column | str) -> Column:
    """Aggregate: 1 when at least half of the non-NULL readings are 1; NULL if none."""
    return F.floor(F.avg(_col(flag)) + F.lit(0.5)).cast("int")


def clear_from_means(means: list[Column]) -> Column:
    """0 if any unrounded flag mean is non-NULL and non-zero, else NULL if any is NULL, else 1."""
    any_set = reduce(lambda a, b: a | b, [F.coalesce(m != 0, F.lit(False)) for m in means])
    any_null = reduce(lambda a, b: a | b, [m.isNull() for m in means])
    return F.when(any_set, F.lit(0)).when(any_null, F.lit(None).cast("int")).otherwise(F.lit(1))


def all_clear(flags: list[str]) -> Column:
    """Aggregate form of :func:`clear_from_means` over the day's readings."""
    return clear_from_means([F.avg(F.col(f)) for f in flags])


def month_name(n: Column | str) -> Column:
    """Full English month name for 1-12, NULL otherwise."""
    n = _col(n)
    expr = F.when(n == 1, F.lit(MONTH_NAMES[0]))
    for i, name in enumerate(MONTH_NAMES[1:], start=2):
        expr = expr.when(n == i, F.lit(name))
    return expr


def is_one(c: Column | str) -> Column:
    """True when the flag equals 1; NULL flags count as false."""
    return F.coalesce(_col(c) == 1, F.lit(False))


def ternary(test: Column, a: Column, b: Column) -> Column:
    """``test ? a : b`` where a NULL test gives NULL rather than the else branch."""
    return F.when(test, a).when(~test, b)
