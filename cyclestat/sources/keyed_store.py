"""A small keyed store on shared storage, of which every publish writes a whole new version.

Publishing upserts by key: each key of the batch replaces its own line, and
keys that the batch lacks stay as they are.  A version counts once its write
has committed, and older ones stay in place.  So a reader finds every key's
old or new line at any moment, all of one publish, and a job that stops halfway
leaves the store as it was.  Meant for views of a few hundred keys (months,
one condition line) with one publisher at a time; it is not a general
key-value store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.sources.versioned_table import VersionedTable


class DuplicateKeyError(ValueError):
    """A batch to publish holds a key more than once (or a NULL key)."""


def check_unique_keys(batch: DataFrame, key: str = "key") -> None:
    """Raise :class:`DuplicateKeyError` unless every key of the batch is non-NULL and unique."""
    bad = batch.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
    offending = bad.limit(5).collect()
    if offending:
        raise DuplicateKeyError(f"refusing to publish: repeated or NULL keys {[r[key] for r in offending]}")


def publish(batch: DataFrame, store_path: str, key: str = "key") -> None:
    """Upsert ``batch`` into the store: its keys are replaced whole, other keys are kept.

    The batch is checked first; a batch with a repeated key is refused and
    the store is left unchanged.  Publishing the same batch twice leaves the
    same store.
    """
    batch = batch.persist()
    try:
        check_unique_keys(batch, key)
        # A folder name cannot tell an empty text from NULL, so only whole numbers name folders.
        folders_by = (key,) if isinstance(batch.schema[key].dataType, T.IntegralType) else ()
        store = VersionedTable(batch.sparkSession, store_path, batch.schema, folders_by=folders_by)
        store.upsert(store.next_version(), batch, [key])
    finally:
        batch.unpersist()


def is_published(spark: SparkSession, store_path: str) -> bool:
    """Whether anything was ever published to the store."""
    return bool(VersionedTable(spark, store_path, T.StructType()).committed_versions())


def read_store(spark: SparkSession, store_path: str, schema: T.StructType) -> DataFrame:
    """Current rows of a store, columns in ``schema`` order (empty when nothing was published)."""
    return VersionedTable(spark, store_path, schema).read().select(*[f.name for f in schema.fields])


def lookup(store: DataFrame, key_text, key: str = "key") -> DataFrame:
    """Rows whose key, written as plain decimal text, equals ``key_text`` exactly.

    ``key_text`` is unvalidated user input: no trimming and no number
    parsing, so '7' can match while '07', ' 7' and '1-12' never do.
    """
    if key_text is None:
        return store.where(F.lit(False))
    return store.where(F.col(key).cast("string") == F.lit(str(key_text)))
