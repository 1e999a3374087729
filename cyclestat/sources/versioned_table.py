"""A keyed table kept as numbered Parquet versions, for idempotent upserts.

Each upsert writes a complete new version ``v=<number>`` next to the old
ones; readers take the highest version whose write committed (Spark leaves a
``_SUCCESS`` marker).  Writing version ``n`` always starts from the newest
committed version below ``n`` and overwrites ``v=n`` itself, so replaying
an update after a failure -- as Structured Streaming does with a
micro-batch -- produces the same version again instead of applying it
twice.  Meant for tables of modest size (one row per day, per month, per
hour); the whole table is rewritten on each version.  A table object
deletes the versions it wrote itself once they are more than ``keep``
versions old; versions left by earlier runs are never touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cyclestat.sources.tables import delete_own_folder, glob_names

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keep: int = 2, folders_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = keep
        # Columns whose values get folders of their own, so that a lookup reads only what it needs.
        self.folders_by = folders_by
        self._written: list[int] = []

    def _dir(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def committed_versions(self) -> list[int]:
        markers = glob_names(self.spark, f"{self.path}/{_PREFIX}*/_SUCCESS")
        return sorted(int(m.rstrip("/").split("/")[-2][len(_PREFIX):]) for m in markers)

    def next_version(self) -> int:
        """A number above all versions, also those whose write never committed."""
        folders = glob_names(self.spark, f"{self.path}/{_PREFIX}*")
        return max((int(folder.rstrip("/").split("/")[-1][len(_PREFIX):]) for folder in folders), default=0) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (below ``before`` when given); empty if there is none."""
        versions = [v for v in self.committed_versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._dir(versions[-1]))

    def write(self, version: int, df: DataFrame) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self._dir(version), partitionBy=list(self.folders_by) or None)
        if version not in self._written:
            self._written.append(version)
        # Versions older than the newest `keep` are no longer read, not even
        # by a replayed update, which starts from the newest version below it.
        newest = max(self._written)
        for old in [v for v in self._written if v < newest - self.keep]:
            delete_own_folder(self.spark, self._dir(old))
            self._written.remove(old)

    def upsert(self, version: int, updates: DataFrame, keys: list[str]) -> None:
        """Version ``version`` = the previous version with the rows of ``updates`` replacing theirs.

        Keys compare NULL-safe, so a NULL key part is a key value of its own.
        """
        base = self.read(before=version)
        cols = [f.name for f in self.schema.fields]
        cond = reduce(lambda a, b: a & b, [base[k].eqNullSafe(updates[k]) for k in keys])
        kept = base.join(updates.select(*keys), cond, "left_anti")
        self.write(version, kept.select(*cols).unionByName(updates.select(*cols)))
