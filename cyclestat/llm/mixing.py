"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Whole passes over the source come first;
what is left of the budget is filled with documents in the order of
exponential keys (Efraimidis and Spirakis): a uniform draw turned into a
waiting time whose rate is the document's quality weight, so that better
documents tend to come earlier.  Running totals are first taken over ranges of
keys; only the range in which the budget runs out is put in order, so no
source, however large, is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Key ranges for each factor of e.  On this scale keys of any rate spread alike, so that no
# range holds more than about one in 5500 documents of one quality weight.
_RANGES = 2048
_DRAWS = 1 << 52


def prose_quality(text: str, words: str) -> Column:
    """A quality weight between 0 and 1: how near the mean length of a word is to that of prose, 6 bytes with its space."""
    mean = F.octet_length(text) / F.greatest(F.col(words), F.lit(1))
    return F.when(F.col(words) > 0, 1 / (1 + F.abs(mean - 6) / 6)).otherwise(F.lit(1.0))


def targets(sizes: dict, weights: Sequence[float], share: float, most: float) -> dict:
    """Words to take from each source: ``share`` of all words, split by weight, none above ``most`` times its size.

    Sources take the weights in turn, ordered by code point with None last.
    """
    ordered = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[number % len(weights)] for number, name in enumerate(ordered)}
    left, open_, result = share * sum(sizes.values()), set(ordered), {}
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = [name for name in ordered if name in open_ and unit * weight[name] > most * sizes[name]]
        if not full:
            return result | {name: unit * weight[name] for name in open_}
        for name in full:
            result[name] = most * sizes[name]
            left -= result[name]
            open_.remove(name)
        left = max(left, 0.0)
    return result


def measured(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", seed: int = 0) -> DataFrame:
    """Each document as ``row`` (all columns) with ``name`` of its source, ``size`` in words, and its place in the order.

    The place is a range of keys, ``part``, and within it ``turn``, the exponential key.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), source_column), F.lit("")).alias("name"),
        F.coalesce(F.col(text_column), F.lit("")).alias("body"), F.col(id_column).alias("id"))
    rows = rows.withColumn("size", F.regexp_count("body", F.lit(WORD)).cast("long"))
    code = F.xxhash64("id", "body", F.lit(seed))
    key = -F.log((F.pmod(code, F.lit(_DRAWS)) + 0.5) / _DRAWS) / prose_quality("body", "size")
    return (rows.select("row", "name", "size", F.struct(key.alias("key"), code.alias("code")).alias("turn"))
            .withColumn("part", F.floor(F.log(F.col("turn.key")) * _RANGES)))


def sampling_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: target, whole passes, how far the order is taken once more, and one document that fills the gap.

    Sources are few: a row for each goes through the Spark driver.
    """
    total = {row["name"]: row["words"] for row in sizes.groupBy("name").agg(F.sum("size").alias("words")).collect()}
    wanted = targets({name[1:] if name else None: words for name, words in total.items()}, weights, share, most)
    target = [float(wanted[name[1:] if name else None]) for name in total]
    passes = [int(aim // max(words, 1)) for aim, words in zip(target, total.values(), strict=True)]
    # An Arrow table, because a list of rows would be turned into a table by Python workers of its own.
    plan = sizes.sparkSession.createDataFrame(pa.table({
        "name": pa.array(total, pa.string()), "source_size": pa.array(total.values(), pa.int64()),
        "target": pa.array(target, pa.float64()), "passes": pa.array(passes, pa.int32()),
        "rest": pa.array([aim - times * words for aim, times, words in zip(target, passes, total.values(), strict=True)], pa.float64())}))

    sizes = sizes.where("size > 0")
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sizes.groupBy("name", "part").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    edge = ranges.join(plan, "name").where("before <= rest AND rest < before + words").select("name", "part", "before", "rest")
    so_far = Window.partitionBy("name").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per source, as in the plan itself, so these joins need not bring a source's documents together.
    inside = (sizes.join(F.broadcast(edge), ["name", "part"]).withColumn("reached", F.col("before") + F.sum("size").over(so_far))
              .withColumn("fits", F.col("reached") <= F.col("rest")))
    cut = inside.groupBy("name", F.col("part").alias("last_part"), "rest", "before").agg(
        F.max(F.when(F.col("fits"), F.col("turn"))).alias("last_turn"), F.max(F.when(F.col("fits"), F.col("reached"))).alias("reached"))
    cut = cut.select("name", "last_part", "last_turn", (F.col("rest") - F.coalesce("reached", "before")).alias("gap"))
    others = sizes.join(F.broadcast(cut), "name").where(~_in_order()).where("size < 2 * gap")
    filler = others.groupBy("name").agg(F.min_by("turn", F.struct(F.abs(F.col("size") - F.col("gap")), "turn")).alias("filler"))
    return plan.drop("rest").join(cut.drop("gap"), "name", "left").join(filler, "name", "left")


def _in_order() -> Column:
    """Whether a document comes before the point where its source's budget runs out."""
    last = (F.col("part") == F.col("last_part")) & (F.col("turn") <= F.col("last_turn"))
    return F.coalesce((F.col("part") < F.col("last_part")) | last, F.lit(False))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """How often each document is taken so that sources reach their shares of the mix.

    Returns ``row``, a struct of all columns of the input, with ``size`` (words),
    ``source_size``, ``target`` and ``copies``.  Reruns agree.  A NULL source
    is a source, a NULL text has no words; rows that repeat both id and text
    are taken alike.  The texts are read twice, so the input should be a stored table.
    """
    rows = measured(documents, id_column, text_column, source_column, seed)
    sizes = materialize(documents.sparkSession, rows.drop("row"), "mixing")
    plan = materialize(documents.sparkSession, sampling_plan(sizes, weights, share, most), "mixing")
    once_more = ((F.col("size") > 0) & _in_order()) | F.coalesce(F.col("turn") == F.col("filler"), F.lit(False))
    return rows.join(plan, "name").select(
        "row", "size", "source_size", "target", (F.col("passes") + once_more.cast("int")).alias("copies"))


def repeat_by_mix(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    taken = mix_sources(documents, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighted 5, 2, 1 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
