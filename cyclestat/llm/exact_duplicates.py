"""Exact deduplication with a two-pass Bloom filter, in DataFrame functions only.

The first pass sets two bits per text in a filter and keeps the bits that were
set more than once.  The second pass looks every text up: one that misses such
a bit is unique and passes straight through; only the others are shuffled and
compared by their full digest.  The filter has a fixed largest size, so it can
be broadcast; on a corpus too large for it more unique texts are shuffled, and
the result stays the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

BLOCK_BITS = 32768
MOST_BLOCKS = 8192
_BITS_PER_ROW = 32
_SHARES = 1000


def digest(text: str) -> Column:
    """Hex SHA-256 of a text column, A to Z lower-cased; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def _bit(bits: str, number: str) -> Column:
    return F.expr(f"shiftright(cast(conv(hex(substring({bits}, {number} div 8 + 1, 1)), 16, 10) AS int), cast({number} % 8 AS int)) & 1")


def repeated_bits(digests: DataFrame, blocks: int) -> DataFrame:
    """The filter: per block of 32768 bits, a bitmap of those set by two rows or more."""
    twice = (digests.select("block", F.explode(F.array("bit1", "bit2")).alias("bit"))
             .groupBy("block", "bit").agg(F.count("*").alias("rows")).where("rows > 1"))
    return twice.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def resolve_duplicates(documents: DataFrame, id_column: str = "doc_id", sha_column: str | None = None,
                       text_column: str = "text") -> DataFrame:
    """Find for every row the row of equal text that stays, the one with the largest id.

    Returns ``row``, a struct of all columns of the input, with ``text_sha256``,
    ``keep_id``, ``group_size`` and ``kept``.  A NULL text equals an empty one; a
    NULL id is smaller than any other; of rows that repeat both id and text
    one stays.  ``sha_column`` names digests already computed.  The input is
    read several times, so it should be a stored table.
    """
    total = documents.count()
    blocks = min(MOST_BLOCKS, total * _BITS_PER_ROW // BLOCK_BITS + 1)
    sha = F.col(sha_column) if sha_column else digest(text_column)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), sha.alias("text_sha256"),
                            F.monotonically_increasing_id().alias("place"))
    keyed = rows.withColumns({
        "block": F.pmod(F.xxhash64("text_sha256"), F.lit(blocks)),
        "bit1": F.pmod(F.xxhash64("text_sha256", F.lit(1)), F.lit(BLOCK_BITS)),
        "bit2": F.pmod(F.xxhash64("text_sha256", F.lit(2)), F.lit(BLOCK_BITS)),
    })
    bits = materialize(documents.sparkSession, repeated_bits(keyed, blocks), "duplicates")
    looked_up = keyed.join(F.broadcast(bits), "block", "left")
    again = F.coalesce(_bit("bits", "bit1") + _bit("bits", "bit2") == 2, F.lit(False))
    unique = looked_up.where(~again).select("row", "text_sha256", F.col("id").alias("keep_id"),
                                            F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    maybe = looked_up.where(again).select("row", "id", "text_sha256", "place")
    # Only rows that repeat id and text are told apart by their place.
    ids = maybe.groupBy("text_sha256", "id").agg(F.count("*").alias("rows"), F.max("place").alias("place"))
    groups = ids.groupBy("text_sha256").agg(F.max(F.struct("id", "rows", "place")).alias("last"), F.sum("rows").alias("group_size"))
    # A group that holds a thousandth of all rows or more is compared in several parts.  There are at most
    # a thousand such groups, and as many parts more than groups.
    groups = groups.withColumn("parts", F.floor(F.col("group_size") * _SHARES / F.lit(max(total, 1))).cast("int") + 1)
    groups = materialize(documents.sparkSession, groups, "duplicates")
    large = groups.where("parts > 1").select("text_sha256", F.col("parts").alias("split"))
    maybe = maybe.join(F.broadcast(large), "text_sha256", "left").withColumn("part", F.pmod(F.xxhash64("place"), F.coalesce("split", F.lit(1))).cast("int"))
    groups = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    kept = F.col("id").eqNullSafe(F.col("last.id")) & ((F.col("last.rows") == 1) | (F.col("place") == F.col("last.place")))
    compared = maybe.join(groups, ["text_sha256", "part"]).select(
        "row", "text_sha256", F.col("last.id").alias("keep_id"), "group_size", kept.alias("kept"))
    return unique.unionByName(compared)


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    return resolve_duplicates(documents, id_column, text_column=text_column).where("kept").select("row.*")


def exact_duplicates(spark, tables_dir: str) -> DataFrame:
    """For every document the one of equal text that stays, the size of the group, and the digest."""
    documents = read_table(spark, tables_dir, "documents")
    digests = materialize(spark, documents.select("doc_id", digest("text").alias("sha")), "digests")
    found = resolve_duplicates(digests, sha_column="sha")
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
