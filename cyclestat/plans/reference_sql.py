"""SQL restatements of queries whose result plain SQL can state, for cross-checking in DuckDB.

The statements read the input tables as views named after them
(``trip_records``, ``month_requests``, ``stored_month_view``, ...).
Statements about weather read ``weather_readings``: the accepted decoded
readings (the columns of the decoding job), since decoding Thrift structs
is not expressible in SQL.  A statement may embed another as ``{name}``.
"""

from __future__ import annotations

import re
from importlib import resources

from cyclestat.schemas import TRIP_FIELDS

_EMBED = re.compile(r"\{([a-z_]+)\}")


def _text(name: str) -> str:
    return resources.files("cyclestat.plans").joinpath("sql", f"{name}.sql").read_text()


def _typed(source: str) -> str:
    return _text("typed_trips").replace("{source}", source)


def reference_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql`` with embedded statements expanded."""
    def expand(match: re.Match) -> str:
        inner = match.group(1)
        if inner == "typed_trips":
            return _typed("trip_records")
        if inner == "typed_distinct_trips":
            return _typed(f"(SELECT DISTINCT {', '.join(TRIP_FIELDS)} FROM trip_records) AS distinct_records")
        return reference_sql(inner)

    return _EMBED.sub(expand, _text(name))
