"""Keyed store: upsert by key, refusal of repeated keys, exact text lookup."""

import pytest

from cyclestat.schemas import MONTHLY_VIEW
from cyclestat.sources.keyed_store import DuplicateKeyError, lookup, publish, read_store


def view(spark, rows):
    return spark.createDataFrame(rows, MONTHLY_VIEW)


def line(key, trips):
    return (key, "x", 1, trips, None, 1.0, 2.0, 3.0)


def test_upsert_replaces_own_keys_and_keeps_others(spark, scratch):
    store = f"{scratch}/store"
    publish(view(spark, [line(1, 10), line(2, 20)]), store)
    publish(view(spark, [line(2, 21), line(3, 30)]), store)
    got = {r["key"]: r["numtrips"] for r in read_store(spark, store, MONTHLY_VIEW).collect()}
    assert got == {1: 10, 2: 21, 3: 30}


def test_publishing_twice_changes_nothing(spark, scratch):
    store = f"{scratch}/store"
    batch = view(spark, [line(1, 10), line(5, 50)])
    publish(batch, store)
    first = sorted(read_store(spark, store, MONTHLY_VIEW).collect())
    publish(batch, store)
    assert sorted(read_store(spark, store, MONTHLY_VIEW).collect()) == first


def test_repeated_key_is_refused_and_store_unchanged(spark, scratch):
    store = f"{scratch}/store"
    publish(view(spark, [line(1, 10)]), store)
    with pytest.raises(DuplicateKeyError):
        publish(view(spark, [line(2, 1), line(2, 2)]), store)
    assert [tuple(r) for r in read_store(spark, store, MONTHLY_VIEW).collect()] == [line(1, 10)]


def test_nulls_survive_and_columns_keep_order(spark, scratch):
    store = f"{scratch}/store"
    publish(view(spark, [(13, None, None, 0, None, None, None, None)]), store)
    got = read_store(spark, store, MONTHLY_VIEW)
    assert got.columns == [f.name for f in MONTHLY_VIEW.fields]
    assert tuple(got.first()) == (13, None, None, 0, None, None, None, None)


def test_readers_and_stopped_jobs_find_whole_lines(spark, scratch):
    store = f"{scratch}/store"
    publish(view(spark, [line(1, 10), line(2, 20)]), store)
    reader = read_store(spark, store, MONTHLY_VIEW)
    publish(view(spark, [line(2, 21)]), store)
    assert {r["key"]: r["numtrips"] for r in reader.collect()} == {1: 10, 2: 20}
    # A write that stopped halfway: rows are there, but it never committed.
    view(spark, [line(1, 99)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/v=000000000003")
    assert {r["key"]: r["numtrips"] for r in read_store(spark, store, MONTHLY_VIEW).collect()} == {1: 10, 2: 21}
    publish(view(spark, [line(3, 30)]), store)
    assert {r["key"]: r["numtrips"] for r in read_store(spark, store, MONTHLY_VIEW).collect()} == {1: 10, 2: 21, 3: 30}


def test_empty_store_reads_empty(spark, scratch):
    assert read_store(spark, f"{scratch}/none", MONTHLY_VIEW).count() == 0


@pytest.mark.parametrize("text,hits", [("7", 1), ("07", 0), (" 7", 0), ("7.0", 0), ("1-12", 0), ("13", 1), (None, 0)])
def test_lookup_is_exact_text(spark, text, hits):
    store = view(spark, [line(7, 1), line(13, 2)])
    assert lookup(store, text).count() == hits
