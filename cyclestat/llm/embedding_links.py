"""Near-duplicate embeddings by an epsilon grid order join.

A cosine of at least ``c`` between two vectors means that their directions lie
within ``sqrt(2 - 2c)`` of each other, the epsilon.  The vectors are sorted by
the cells that a grid of that width makes on their leading principal
dimensions, and cut into intervals of the sequence.  Two intervals are joined
by halving them until they are small enough to compare, skipping every two
parts whose bounds lie further apart than epsilon.  The intervals are written
once and read again for each comparison, so the disk space grows with the
vectors, not with the pairs of intervals.  Equal vectors are compared once, and
links are counted where they are found, never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.llm.components import connected_components, merge_labels
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

DIMENSIONS = 8
_LEAF = 512
_FOUND = "id long, links long, root long"
_INTERVALS = "number long, low array<double>, high array<double>, ids binary, copies binary, vectors binary"


def _directions(values: np.ndarray, width: int) -> np.ndarray:
    """Unit vectors in double precision."""
    vectors = values.astype(np.float64).reshape(-1, width)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _numbers(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def principal_axes(vectors: DataFrame, width: int, count: int = DIMENSIONS) -> np.ndarray:
    """Directions in which the unit vectors of ``vector`` vary most, as columns."""
    def moments(batches):
        for batch in batches:
            found = _directions(_numbers(batch.column("vector")), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(found)]), pa.array([found.sum(axis=0)]), pa.array([(found.T @ found).ravel()])], ["n", "sums", "products"])

    parts = vectors.select("vector").mapInArrow(moments, "n long, sums array<double>, products array<double>")
    total, mean, products = 0, np.zeros(width), np.zeros(width * width)
    for part in parts.toLocalIterator():
        total, mean, products = total + part["n"], mean + np.array(part["sums"]), products + np.array(part["products"])
    mean /= max(total, 1)
    _, axes = np.linalg.eigh(products.reshape(width, width) / max(total, 1) - np.outer(mean, mean))
    return axes[:, ::-1][:, :count]


class _Interval:
    """A run of the sequence: ids, how often each vector occurs, directions, and places on the leading dimensions."""

    def __init__(self, ids, copies, vectors, places):
        self.ids, self.copies, self.vectors, self.places = ids, copies, vectors, places
        self.low, self.high = places.min(axis=0), places.max(axis=0)

    def __len__(self) -> int:
        return len(self.ids)

    def halves(self) -> list[_Interval]:
        middle = len(self) // 2
        return [_Interval(self.ids[part], self.copies[part], self.vectors[part], self.places[part])
                for part in (slice(middle), slice(middle, None))]


def _distance(low, high, other_low, other_high) -> np.ndarray:
    """Least distance between boxes on the leading dimensions."""
    return np.linalg.norm(np.maximum(0, np.maximum(low - other_high, other_low - high)), axis=-1)


def _close_parts(left: _Interval, right: _Interval, epsilon: float):
    """Small parts of two intervals that may hold links; of an interval with itself, each two parts once."""
    pending = [(left, right)]
    while pending:
        a, b = pending.pop()
        if _distance(a.low, a.high, b.low, b.high) > epsilon:
            continue
        if max(len(a), len(b)) <= _LEAF:
            yield a, b
        elif a is b:
            first, second = a.halves()
            pending += [(first, first), (first, second), (second, second)]
        elif len(a) >= len(b):
            pending += [(half, b) for half in a.halves()]
        else:
            pending += [(a, half) for half in b.halves()]


def _pairs(intervals: DataFrame, dimensions: int, epsilon: float) -> DataFrame:
    """Every two intervals whose bounds lie within epsilon, once, and each interval with itself."""
    one, other = (intervals.select(*[F.col(name).alias(f"{name}_{side}") for name in intervals.columns]) for side in "ab")
    gaps = [F.greatest(F.lit(0.0), F.col("low_a")[place] - F.col("high_b")[place], F.col("low_b")[place] - F.col("high_a")[place]) for place in range(dimensions)]
    close = sum((gap * gap for gap in gaps), F.lit(0.0)) <= epsilon * epsilon
    # Which of the two comes first alternates, so that all tasks get as many pairs.
    first, second = F.col("number_a"), F.col("number_b")
    once = (first == second) | ((first < second) == ((first + second) % 2 == 0))
    return one.join(other.hint("shuffle_replicate_nl"), once & close)


def _links_of_length(rows: DataFrame, width: int, least_cosine: float, interval_rows: int) -> DataFrame:
    """Links between different vectors of one length: ``id``, its number of ``links``, and the ``root`` it is linked to."""
    spark = rows.sparkSession
    axes, epsilon = principal_axes(rows, width), float(np.sqrt(2 - 2 * least_cosine)) + 1e-9
    distinct = rows.groupBy("digest").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("id"), F.count("*").alias("copies")).drop("digest")
    kind = distinct.schema["vector"].dataType.elementType.simpleString()
    number_type = np.float32 if kind == "float" else np.float64

    def place(batches):
        for batch in batches:
            cells = np.floor(_directions(_numbers(batch.column("vector")), width) @ axes / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    placed = distinct.mapInArrow(place, f"vector array<{kind}>, id long, copies long, cells array<int>")
    ordered = placed.repartitionByRange("cells", "id").sortWithinPartitions("cells", "id").withColumn("part", F.spark_partition_id())

    def pack(batches):
        number = 0
        for batch in batches:
            for start in range(0, batch.num_rows, interval_rows):
                part = batch.slice(start, interval_rows)
                vectors = _numbers(part.column("vector"))
                places = _directions(vectors, width) @ axes
                columns = (part.column("id").to_numpy(), part.column("copies").to_numpy(), vectors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(part.column("part")[0].as_py() << 32) + number]), pa.array([places.min(axis=0)]), pa.array([places.max(axis=0)]),
                     *(pa.array([x.tobytes()], pa.binary()) for x in columns)],
                    ["number", "low", "high", "ids", "copies", "vectors"])
                number += 1

    def side(row: dict, name: str) -> _Interval:
        vectors = _directions(np.frombuffer(row[f"vectors_{name}"], dtype=number_type), width)
        return _Interval(np.frombuffer(row[f"ids_{name}"], dtype=np.int64), np.frombuffer(row[f"copies_{name}"], dtype=np.int64), vectors, vectors @ axes)

    def join(batches):
        for batch in batches:
            for number in range(batch.num_rows):
                row, = batch.slice(number, 1).to_pylist()
                one = side(row, "a")
                found = _links_between(one, one if row["number_a"] == row["number_b"] else side(row, "b"), epsilon, least_cosine)
                if found.num_rows:
                    yield found

    intervals = materialize(spark, ordered.mapInArrow(pack, _INTERVALS), "embeddings")
    return materialize(spark, _pairs(intervals, axes.shape[1], epsilon).mapInArrow(join, _FOUND), "embeddings")


def _links_between(one: _Interval, other: _Interval, epsilon: float, least_cosine: float) -> pa.RecordBatch:
    """Number of links of each linked vector of two intervals, and the smallest one that it reaches there."""
    ids = np.unique(np.concatenate([one.ids, other.ids]))
    links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for a, b in _close_parts(one, other, epsilon):
        near = a.vectors @ b.vectors.T >= least_cosine
        if a is b:
            np.fill_diagonal(near, False)
        left, right = np.nonzero(near)
        if not len(left):
            continue
        rows_of, columns_of = np.searchsorted(ids, a.ids), np.searchsorted(ids, b.ids)
        np.add.at(links, rows_of, near @ b.copies)
        if a is not b:
            np.add.at(links, columns_of, a.copies @ near)
        labels = merge_labels(labels, rows_of[left], columns_of[right])
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[labels[found]])], ["id", "links", "root"])


def link_embeddings(embeddings: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id",
                    vector_column: str = "embedding", interval_rows: int = 4096) -> DataFrame:
    """Count the links of every vector and find the group it belongs to.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least
    ``least_cosine``), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is the vector itself).  A vector that is NULL, zero,
    or holds NULL or non-finite numbers links with nothing, and neither does one
    whose id is NULL (its component is NULL).  Only vectors of equal length are
    compared; each length that occurs takes a pass of its own.
    An id should name one vector; rows that repeat both count as two vectors,
    and different vectors of one id share a group.  Other columns are not carried.
    """
    spark = embeddings.sparkSession
    single = embeddings.schema[vector_column].dataType.elementType == T.FloatType()
    vector = F.col(vector_column) if single else F.col(vector_column).cast("array<double>")
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Equal vectors meet by their digest, which takes a fraction of the space of the vectors.
    rows = rows.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("vector")).alias("vector")).withColumn(
        "digest", F.unhex(F.sha2(F.col("vector").cast("string").cast("binary"), 256)))
    compared = rows.where("vector IS NOT NULL")

    found = spark.createDataFrame([], _FOUND)
    for width, in compared.select(F.size("vector").alias("width")).distinct().orderBy("width").collect():
        found = found.unionByName(_links_of_length(compared.where(F.size("vector") == width), width, least_cosine, interval_rows))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    distinct = compared.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    groups = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    result = rows.select("vec_id", "digest").join(groups, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_components(spark, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
