"""Near-duplicate documents by SimHash fingerprints, compared through BK-trees.

A BK-tree hangs each fingerprint below its parent on an edge named by their
Hamming distance; a search within a radius follows only edges whose number
lies within the radius of the distance to the parent.  The fingerprints are
dealt to many trees: two that differ in at most ``radius`` bits agree on at
least one of ``radius + 1`` bit fields, so one tree per field value finds every
link, and no tree has to hold, and no search to visit, the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.llm.components import connected_components, merge_labels
from cyclestat.llm.verdicts import keep_by_id
from cyclestat.llm.words import text_bytes
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

BITS = 64
_STEP = 1 << 19


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if more than half of its shingles' XXH64 hashes have it.

    Words are lower-cased (A to Z) and joined by single spaces; a text of fewer
    words than a shingle is one shingle, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[start:] for start in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, seed) for run in runs), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for low in range(0, len(hashes), 1 << 14):
        part = hashes[low:low + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of each document; a NULL text counts as empty."""
    def compute(batches):
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in text_bytes(batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


class BKForest:
    """BK-trees over fingerprints, one tree for each value of ``tree``, grown and searched level by level."""

    def __init__(self, values: np.ndarray, tree: np.ndarray):
        self.values = values
        _, branch = np.unique(tree, return_inverse=True)
        waiting, edges, children = np.arange(len(values)), [], []
        self.root = np.empty(len(values), dtype=np.int64)
        while len(waiting):
            names, first, place = np.unique(branch, return_index=True, return_inverse=True)
            parent = waiting[first][place]
            if not edges:
                self.root[:] = parent
            edges.append(names if edges else np.full(len(names), -1))
            children.append(waiting[first])
            rest = np.ones(len(waiting), dtype=bool)
            rest[first] = False
            waiting, parent = waiting[rest], parent[rest]
            branch = parent * (BITS + 1) + np.bitwise_count(values[waiting] ^ values[parent])
        edges = np.concatenate(edges) if edges else np.zeros(0, dtype=np.int64)
        order = np.argsort(edges, kind="stable")
        self.edges, self.children = edges[order], (np.concatenate(children)[order] if len(order) else edges)

    def near(self, radius: int):
        """Pairs of positions of fingerprints in one tree within ``radius`` bits, in pieces of bounded size."""
        everyone = np.arange(len(self.values))
        pending = [(everyone[low:low + _STEP], self.root[low:low + _STEP]) for low in range(0, len(everyone), _STEP)]
        while pending:
            query, node = pending.pop()
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            close = (distance <= radius) & (query < node)
            if close.any():
                yield query[close], node[close]
            base = node * (BITS + 1)
            low = np.searchsorted(self.edges, base + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, base + np.minimum(distance + radius, BITS), side="right") - low
            ends = np.cumsum(count)
            cuts = np.searchsorted(ends, np.arange(_STEP, ends[-1] + _STEP, _STEP)) if len(ends) else []
            start = 0
            for cut in np.minimum(np.asarray(cuts, dtype=np.int64) + 1, len(query)):
                part = slice(start, cut)
                total = int(count[part].sum())
                if total:
                    first = np.cumsum(count[part]) - count[part]
                    step = np.arange(total) - np.repeat(first - low[part], count[part])
                    pending.append((np.repeat(query[part], count[part]), self.children[step]))
                start = cut


def near_links(prints: DataFrame, radius: int = 3, shard_rows: int = 200_000) -> DataFrame:
    """Links ``a``, ``b`` between ids whose distinct fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with an ``id``.  Of
    each group of linked fingerprints in a shard, every member is linked to
    one of them, so a dense group gives one link per member and tree, not one
    per pair.
    """
    fields = radius + 1
    limits = [BITS * field // fields for field in range(fields + 1)]
    keys = F.array(*[
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * fields + field
        for field, (low, high) in enumerate(zip(limits, limits[1:], strict=False))
    ])
    shards = prints.count() * fields // shard_rows + 1
    dealt = prints.select("id", "fingerprint", F.explode(keys).alias("tree")).withColumn("shard", F.pmod(F.xxhash64("tree"), F.lit(shards)))

    def link(table):
        ids, owner = np.unique(table["id"].to_numpy(), return_inverse=True)
        forest = BKForest(table["fingerprint"].to_numpy().view(np.uint64), table["tree"].to_numpy())
        labels = np.arange(len(ids))
        for left, right in forest.near(radius):
            labels = merge_labels(labels, owner[left], owner[right])
        linked = np.flatnonzero(labels != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by at most ``radius`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the group.  Documents with equal fingerprints are compared
    once, so copies cost nothing.  NULL and empty texts share fingerprint 0 and
    are linked like others; a row whose id is NULL belongs to the group of
    its fingerprint (NULL if only such rows have it); other columns are not carried.
    """
    spark = documents.sparkSession
    prints = materialize(spark, fingerprints(documents, id_column, text_column, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    distinct = materialize(spark, distinct, "fingerprints")
    components = connected_components(near_links(distinct, radius))
    groups = distinct.join(components, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns."""
    groups = near_duplicates(documents, shingle=shingle, radius=radius)
    return keep_by_id(documents, groups.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def simhash_components(spark, tables_dir: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
