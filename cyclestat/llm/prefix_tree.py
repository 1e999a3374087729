"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share a path from the root.  They
are sorted by their turns and cut into range shards, so a shard holds whole
branches, except for the nodes on its first and last path, which neighbouring
shards may have too.  Each shard keeps its conversations in a ternary search
tree over the numbers of its turns.  A shard knows the last path of the shard
before it and the first path of the one after it, so that every node, leaf and
saving is counted once, and what several shards say about a node just adds up.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.plans.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD_TURNS = 1 << 19
_TURN = 16
_IDS = 1000
_NODES = ("shard int, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, part int, ids string")


class TernaryTree:
    """Sequences of numbers; each node has one number, smaller and larger siblings, and the nodes that follow it."""

    def __init__(self):
        self.number, self.smaller, self.larger, self.following, self.item = [], [], [], [], []
        self.top = -1

    def add(self, numbers: list[int], item: int) -> None:
        """Add a sequence of at least one number; ``item`` is stored at its last node."""
        links, at = None, 0
        node = self.top
        for depth, number in enumerate(numbers):
            while node >= 0 and self.number[node] != number:
                links = self.smaller if number < self.number[node] else self.larger
                at, node = node, links[node]
            if node < 0:
                node = len(self.number)
                if links is None:
                    self.top = node
                else:
                    links[at] = node
                self.number.append(number)
                for column in (self.smaller, self.larger, self.following, self.item):
                    column.append(-1)
            if depth + 1 < len(numbers):
                links, at, node = self.following, node, self.following[node]
        self.item[node] = item

    def walk(self):
        """All nodes, each before those that follow it, as (node, node before it or -1)."""
        waiting = [(self.top, -1)] if self.top >= 0 else []
        while waiting:
            node, before = waiting.pop()
            yield node, before
            waiting += [(other, before) for other in (self.smaller[node], self.larger[node]) if other >= 0]
            if self.following[node] >= 0:
                waiting.append((self.following[node], node))


def _medians(count: int):
    """The numbers below ``count``, the middle one of each stretch before those beside it."""
    waiting = [(0, count)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def shared_turns(path: bytes, other: bytes | None) -> int:
    """How many turns two paths have in common at their beginning; -1 without another path."""
    if other is None:
        return -1
    turns = min(len(path), len(other)) // _TURN
    own, others = (np.frombuffer(one, dtype=f"S{_TURN}", count=turns) for one in (path, other))
    apart = np.flatnonzero(own != others)
    return int(apart[0]) if len(apart) else turns


@dataclass(slots=True)
class Node:
    """One shared beginning, and what a shard adds up about the conversations below it."""

    depth: int
    parent: int
    group: int
    key: bytes | None
    on_first: bool
    on_last: bool
    through: int = -1
    members: int = 0
    smallest: int | None = None
    branches: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def add(self, members: int, smallest: int, through: int) -> None:
        self.members, self.through = self.members + members, through
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


def shard_nodes(shard: int, paths: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """The nodes of one shard, given the last path of the shard before and the first path of the one after.

    Nodes that a neighbour has too get a key as ``node``, and the ids that end there follow in rows of
    their own, 1000 in each; the nodes right below them name that key as ``parent``.
    """
    paths = paths.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    keys, ids, sizes = paths["path"].to_pylist(), paths["conv_id"].to_pylist(), paths["words"].to_pylist()
    starts = [number for number, key in enumerate(keys) if not number or key != keys[number - 1]]
    groups = list(zip(starts, [*starts[1:], len(keys)], strict=True))
    turns, codes = np.unique(np.frombuffer(b"".join(keys[low] for low in starts), dtype=f"S{_TURN}"), return_inverse=True)
    limits = np.cumsum([0, *(len(keys[low]) // _TURN for low in starts)]).tolist()
    codes = codes.tolist()
    sequences = [codes[low:high] for low, high in zip(limits, limits[1:], strict=False)]
    tree = TernaryTree()
    for number in _medians(len(sequences)):
        if sequences[number]:
            tree.add(sequences[number], number)

    known, open_end = shared_turns(keys[0], before), shared_turns(keys[-1], after)
    # The root comes first; conversations without turns end there, and sort before all others.
    nodes, place = [Node(0, -1, -1 if sequences[0] else 0, b"" if max(known, open_end) >= 0 else None, True, True)], {-1: 0}
    for at, up in tree.walk():
        parent, code = nodes[place[up]], tree.number[at]
        on_first, on_last = (on and parent.depth < len(path) and path[parent.depth] == code
                             for on, path in ((parent.on_first, sequences[0]), (parent.on_last, sequences[-1])))
        both_have = (on_first and parent.depth < known) or (on_last and parent.depth < open_end)
        key = hashlib.sha256(parent.key + turns[code].ljust(_TURN, b"\0")).digest() if both_have else None
        place[at] = len(nodes)
        nodes.append(Node(parent.depth + 1, place[up], tree.item[at], key, on_first, on_last))

    for node in reversed(nodes):
        if node.group >= 0:
            low, high = groups[node.group]
            node.add(high - low, ids[low], low)
        seen = node.on_first and node.depth <= known
        goes_on = node.on_last and node.depth == len(sequences[-1]) <= open_end
        node.leaves += not (node.branches or goes_on)
        node.saved += (node.members - (not seen)) * (sizes[node.through][node.depth - 1] if node.depth else 0)
        if node.parent >= 0:
            parent = nodes[node.parent]
            parent.add(node.members, node.smallest, node.through)
            parent.branches, parent.children = parent.branches + 1, parent.children + (not seen)
            parent.leaves, parent.saved = parent.leaves + node.leaves, parent.saved + node.saved

    rows = []
    for node in nodes:
        above = nodes[node.parent] if node.parent >= 0 else None
        ends = [str(number) for number in ids[slice(*groups[node.group])]] if node.group >= 0 else []
        rows.append((shard, node.key, above and above.key, node.depth, node.smallest, above and above.smallest, node.members, node.children,
                     node.leaves, node.saved, hashlib.sha256(",".join(ends).encode()).hexdigest(), None, None))
        if node.key is not None:
            rows += [(shard, node.key, *[None] * 9, part, ",".join(ends[part:part + _IDS])) for part in range(0, len(ends), _IDS)]
    return _table(rows)


def _table(rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in _NODES.split(", ")]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, zip(*rows, strict=True), strict=True)})


def _digest_ids(batches):
    """SHA-256 of each node's ids, which come in order, some in each row; a node's rows are never held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key != node:
                done.append((node, digest))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        done = [(key, found.hexdigest()) for key, found in done if found is not None]
        yield pa.RecordBatch.from_pydict({"node": pa.array([key for key, _ in done], pa.binary()), "digest": pa.array([found for _, found in done], pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "digest": [digest.hexdigest()]})


def turn_paths(conversations: DataFrame, members: DataFrame | None = None, id_column: str = "conv_id",
               order_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: ``path``, a code of 16 bytes for each turn in order, and ``words`` of each turn."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_column, text_column))
    code = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _TURN)
    turn = F.struct(F.col(order_column).alias("turn"), code.alias("code"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = conversations.select(F.col(id_column).cast("long").alias("conv_id"), turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(id_column).cast("long").alias("conv_id")), allowMissingColumns=True)
    turns = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.words").alias("words"))


def prefix_tree(conversations: DataFrame, members: DataFrame | None = None, id_column: str = "conv_id", order_column: str = "turn",
                role_column: str = "role", text_column: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The tree of all beginnings that conversations (one row per turn) have, from the empty one on.

    Returns one row per node: ``conv_id``, the smallest id of its members, the
    conversations that begin with it; ``depth`` in turns; ``parent_conv_id``,
    NULL for the root; ``n_convs``, the members; ``n_children``; ``n_leaves`` in
    its branch; ``saved_tokens``, the words that need not be repeated if each
    node of the branch is kept once; and ``ends_sha256`` of the ids that end there.

    Turns go by ``order_column``, NULL first; turns of equal number come in a
    fixed order.  A NULL role or text counts as empty, a row without an id is no
    part of any conversation, and repeated rows are repeated turns.  ``members``
    adds ids that may have no turns.  Without conversations there are no nodes.
    A conversation is handled whole, with about 100 bytes for each of its turns.
    """
    spark = conversations.sparkSession
    paths = materialize(spark, turn_paths(conversations, members, id_column, order_column, role_column, text_column), "prefixes")
    total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(total // shard_turns + 1, min(spark.sparkContext.defaultParallelism, total // _IDS + 1))
    # The id belongs to the range, so that any number of equal conversations can be spread over shards.
    cut = paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    cut = materialize(spark, cut, "prefixes")
    by_shard = Window.orderBy("shard")
    edges = cut.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))

    def grow(key, own, edge):
        return shard_nodes(key[0].as_py(), own, edge["before"][0].as_py(), edge["after"][0].as_py())

    nodes = materialize(spark, cut.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(grow, _NODES), "prefixes")
    return _merged(nodes)


def _merged(nodes: DataFrame) -> DataFrame:
    """Nodes of all shards, those that neighbouring shards share added up."""
    spark = nodes.sparkSession
    shared = nodes.where("node IS NOT NULL")
    ids = shared.where("ids IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard", "part")
    digests = ids.select("node", "ids").mapInArrow(_digest_ids, "node binary, digest string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shared.where("ids IS NULL").groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    merged = materialize(spark, merged.join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))), "prefixes")
    ids_of = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    found = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # Within a shard, so that children of a node that all shards have are not brought together.
    in_shard = shared.where("ids IS NULL").select("shard", F.col("node").alias("parent")).join(ids_of, "parent")
    inner = nodes.where("node IS NULL").join(in_shard, ["shard", "parent"], "left")
    inner = inner.select("conv_id", F.coalesce("shared_conv_id", "parent_conv_id").alias("parent_conv_id"), *found)
    edge = merged.join(ids_of, "parent", "left").select("conv_id", F.col("shared_conv_id").alias("parent_conv_id"), *found)
    return inner.unionByName(edge).select("conv_id", "depth", "parent_conv_id", *found[1:])
