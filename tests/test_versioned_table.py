"""Versioned keyed table: upserts, idempotent replays and pruning of its own old versions."""

import os

from pyspark.sql import types as T

from cyclestat.sources.versioned_table import VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.LongType())])


def contents(table):
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_upserts_replays_and_pruning(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, keep=1)
    assert table.read().count() == 0
    table.upsert(1, spark.createDataFrame([(1, 10), (2, 20), (None, 0)], SCHEMA), ["k"])
    table.upsert(2, spark.createDataFrame([(2, 21), (None, 5)], SCHEMA), ["k"])
    assert contents(table) == sorted([(1, 10), (2, 21), (None, 5)], key=repr)
    # Replaying update 2 (as after a failure) gives the same version again.
    table.upsert(2, spark.createDataFrame([(2, 21), (None, 5)], SCHEMA), ["k"])
    assert contents(table) == sorted([(1, 10), (2, 21), (None, 5)], key=repr)
    table.upsert(3, spark.createDataFrame([(3, 30)], SCHEMA), ["k"])
    table.upsert(4, spark.createDataFrame([(1, 11)], SCHEMA), ["k"])
    assert contents(table) == sorted([(1, 11), (2, 21), (3, 30), (None, 5)], key=repr)
    assert table.committed_versions() == [3, 4]
    assert sorted(os.listdir(f"{scratch}/t")) == ["v=000000000003", "v=000000000004"]


def test_versions_from_another_run_are_kept(spark, scratch):
    first = VersionedTable(spark, f"{scratch}/t", SCHEMA, keep=0)
    first.upsert(1, spark.createDataFrame([(1, 1)], SCHEMA), ["k"])
    second = VersionedTable(spark, f"{scratch}/t", SCHEMA, keep=0)
    second.upsert(2, spark.createDataFrame([(2, 2)], SCHEMA), ["k"])
    second.upsert(3, spark.createDataFrame([(3, 3)], SCHEMA), ["k"])
    assert second.committed_versions() == [1, 3]
    assert contents(second) == sorted([(1, 1), (2, 2), (3, 3)], key=repr)
