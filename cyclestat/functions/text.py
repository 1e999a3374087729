"""Column expressions over raw text: presence, regex captures, lenient numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the text is neither NULL nor empty; a lone space counts as present."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def all_present(cols: list[str]) -> Column:
    """True when every named field is present (never NULL, so it is safe in a filter)."""
    return reduce(lambda a, b: a & b, [F.coalesce(present(c), F.lit(False)) for c in cols])


def regex_capture(c: Column | str, pattern: str, group: int) -> Column:
    """Capture group of the first match, or NULL when the pattern does not match.

    Spark's ``regexp_extract`` returns '' on no match; this keeps an empty
    capture ('') apart from no match (NULL).
    """
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def date_text(starttime: Column | str) -> Column:
    """Start text up to its last space; NULL when there is no space."""
    s = _col(starttime)
    after_last_space = F.substring_index(s, " ", -1)
    return F.when(
        F.instr(s, " ") > 0,
        F.substring(s, F.lit(1), F.length(s) - F.length(after_last_space) - F.lit(1)),
    )


def date_part_texts(date: Column | str) -> tuple[Column, Column, Column]:
    """Month, day and year texts of a start time's date text (see :func:`date_text`).

    A start time reads as ``A/B/C D`` with every part as long as possible
    from the left, i.e. the regular expression ``^(.*)/(.*)/(.*) (.*)$``
    with dot matching line breaks.  C therefore ends at the last space, B
    and C are the last two slash-separated parts of the date text and A is
    everything before them, slashes included.  ``'1/2/2014 9:00 AM'`` gives
    year text ``'2014 9:00'``.  Fewer than two slashes (or no date text)
    gives NULL for all three.  Written with ``split`` rather than a regular
    expression per part.
    """
    parts = F.split(_col(date), "/")
    n = F.size(parts)
    matched = n >= 3
    month = F.array_join(F.slice(parts, F.lit(1), n - F.lit(2)), "/")
    return (
        F.when(matched, month),
        F.when(matched, F.element_at(parts, -2)),
        F.when(matched, F.element_at(parts, -1)),
    )


def lenient_int(c: Column | str, kind: str = "int") -> Column:
    """Text to INT, or to the wider integer ``kind`` names, without ever failing.

    Decimal text -- an optional leading sign, digits, at most one point --
    is truncated toward zero ('902.9' -> 902, '-.5' -> 0, '07' -> 7).
    Anything else (thousands separators, spaces, words, exponents) and
    values out of range become NULL.  The shape test uses plain string
    functions (no regular expression per row): with the digits removed, at
    most a sign and a point may remain, the sign only in front.
    """
    c = _col(c)
    rest = F.translate(c, "0123456789", "")
    has_digit = F.length(c) > F.length(rest)
    sign = F.substring(rest, 1, 1)
    signed = sign.isin("+", "-")
    shape_ok = rest.isin("", ".", "+", "-", "+.", "-.") & has_digit & (~signed | c.startswith(sign))
    whole = F.substring_index(c, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast(kind)).otherwise(whole.try_cast(kind))
    return F.when(shape_ok, value)


def digit_runs_shape(c: Column | str) -> Column:
    """Text with each maximal run of ASCII digits replaced by 'n'."""
    return F.regexp_replace(_col(c), "[0-9]+", "n")
