"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into runs of bytes.  Their token-byte incidence
matrices A and B are kept in compressed rows, and Gustavson's row-by-row
product A·Bᵀ tells which tokens overlap, and in how many bytes.  Where tokens of
both end together, a group ends: the group-incidence matrices tell which tokens
share one.

Neither tokenizer joins a word to the space before the next one, so texts are
aligned a word at a time, and a task aligns each different word once.  How
often two tokens are linked in the whole corpus is counted with Spark.  Pairs
that hold a fixed share of all links are few by their nature and are handed to
every task; only links of rarer pairs are shuffled to their counts.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from cyclestat.llm.words import portions
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

SPACE = "▁"
#: A pair with at least one in so many links is joined without a shuffle; there can be no more such pairs than this number.
FREQUENT = 1 << 20
_WORD_START = re.compile(r"(?<=\S)(?= )")
_KNOWN_BYTES = 3 << 20
_ROWS = 200
_JOINED = 64
_LEARNT = 1 << 14
_BLOCK = 1 << 18
ALIGNED = "place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string, links array<long>"


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed rows: row ``r`` has ``values`` at ``columns``, both from ``starts[r]`` to ``starts[r + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """Gustavson's product: row by row, the rows of ``other`` that a row's columns name are added up."""
        taken = np.diff(other.starts)[self.columns]
        ends = np.cumsum(taken)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[self.columns] - ends + taken, taken)
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), taken)
        width = int(other.columns.max(initial=0)) + 1
        cells, values = row * width + other.columns[at], np.repeat(self.values, taken) * other.values[at]
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], values[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        total = np.add.reduceat(values, first) if len(first) else values
        starts = np.searchsorted(cells[first], np.arange(len(self.starts)) * width)
        return SparseRows(starts, cells[first] % width, total)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the overlapping tokens of A and B, and the bytes they share, from where the tokens end."""
    starts_a, found = np.concatenate([[0], ends_a]), []
    for low in range(0, len(ends_a), _BLOCK):
        starts = starts_a[low:low + _BLOCK + 1]
        reached = np.arange(starts[0], starts[-1])
        token_b = np.searchsorted(ends_b, reached, side="right")
        ones = np.ones(len(reached), dtype=np.int64)
        a = SparseRows(starts - starts[0], np.arange(len(reached)), ones)
        b_transposed = SparseRows(np.arange(len(reached) + 1), token_b - token_b[0], ones)
        links = a @ b_transposed
        found.append((np.repeat(np.arange(low, low + len(starts) - 1), np.diff(links.starts)), links.columns + token_b[0], links.values))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, dtype=np.int64),) * 3


class Aligner:
    """Aligns words, remembering those that it has seen."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        spec = sentencepiece_model_pb2.ModelProto.FromString(piece_model)
        if spec.normalizer_spec.precompiled_charsmap or any(re.search(f"[^{SPACE}]{SPACE}", piece.piece) for piece in spec.pieces):
            raise ValueError("the piece model must leave characters as they are and start words at spaces")
        spec.normalizer_spec.add_dummy_prefix = False
        self.b = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        pieces = [bytes([int(piece.piece[1:-1], 16)]) if piece.type == piece.BYTE else piece.piece.replace(SPACE, " ").encode() for piece in spec.pieces]
        self.tokens = pa.array(byte_level_tokens(byte_vocabulary)), pa.array(pieces)
        self.lengths = [pc.binary_length(tokens).to_numpy() for tokens in self.tokens]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups = pa.array([], pa.string())
        self.kept_bytes = 0
        self.sizes = np.zeros((6, 0), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, and that this method can hold at once."""
        ends = np.cumsum([len(word.encode()) for word in words])
        whole = "".join(words).encode()
        ids_a, ids_b = self.encode(words)
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (ids_a, ids_b), strict=True))
        good = all(pc.binary_join(listed([0, len(ids)], tokens.take(pa.array(ids))), b"")[0].as_py() == whole
                   for tokens, ids in zip(self.tokens, (ids_a, ids_b), strict=True))
        if not good and len(words) > 1:
            self.learn(words[:len(words) // 2])
            return self.learn(words[len(words) // 2:])
        if not good:
            ids_a, ids_b, ends_a, ends_b = (np.zeros(0, dtype=np.int64),) * 4
        counts = [np.diff(np.searchsorted(found, ends, side="right"), prepend=0) for found in (ends_a, ends_b)]

        token_a, token_b, _ = overlaps(ends_a, ends_b)
        word_of_a, word_of_b = (np.repeat(np.arange(len(words)), count) for count in counts)
        group_ends = ends_a[np.isin(ends_a, ends_b, kind="table")] if len(ends_a) else ends_a
        # One entry a row: the group of each token.  The product of the two group incidences gives an A token all
        # B tokens of its group, a run of neighbours, so only its length is kept.
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        in_group = np.bincount(group_b, minlength=len(group_ends))
        word_of_group = word_of_b[np.searchsorted(group_b, np.arange(len(group_ends)))]
        per_word = lambda word, weights=None: np.bincount(word, weights, minlength=len(words)).astype(np.int64)
        sizes = np.stack([*counts, per_word(word_of_group), per_word(word_of_a[token_a]), per_word(word_of_a, in_group[group_a]), np.full(len(words), not good)])

        sides = [pc.binary_join(listed(np.searchsorted(group, np.arange(len(group_ends) + 1)), pc.cast(pa.array(ids), pa.string())), ",")
                 for ids, group in ((ids_a, group_a), (ids_b, group_b))]
        written = pc.binary_join_element_wise(*sides, "|")
        self.groups = pa.concat_arrays([self.groups, pc.binary_join(listed(np.cumsum([0, *sizes[2]]), written), ";")])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.sizes = np.concatenate([self.sizes, sizes], axis=1)
        self.links = np.concatenate([self.links, ids_a[token_a] * len(self.tokens[1]) + ids_b[token_b]])
        self.kept_bytes += len(whole)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B for all words in a row.

        Words are encoded some at a time, because no token goes on from a word into the space of the next.
        White space at the end of a word would join that space, so nothing follows such a word.
        """
        joined, held = [], []
        for word in words:
            held.append(word)
            if len(held) == _JOINED or word[-1].isspace():
                joined.append("".join(held))
                held = []
        joined.append("".join(held))
        found = (encoding.ids for encoding in self.a.encode_batch_fast(joined, add_special_tokens=False)), self.b.encode(joined, num_threads=1)
        return tuple(np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in found)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Sizes, groups and links of whole texts; see :func:`align_documents`."""
        if self.kept_bytes > _KNOWN_BYTES:
            self.forget()
        words = [_WORD_START.split(f" {text}") if text else [] for text in texts]
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        for low in range(0, len(new), _LEARNT):
            self.learn(new[low:low + _LEARNT])
        counts = np.fromiter(map(len, words), dtype=np.int64)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        text_of = np.repeat(np.arange(len(texts)), counts)
        bad = np.bincount(text_of, self.sizes[5][at], minlength=len(texts)) > 0
        at, text_of = at[~bad[text_of]], text_of[~bad[text_of]]
        sizes = [np.bincount(text_of, row[at], minlength=len(texts)).astype(np.int64) for row in self.sizes[:5]]
        groups = pc.binary_join(listed(np.cumsum([0, *np.where(bad, 0, counts)]), self.groups.take(pa.array(at))), ";")
        taken, ends = self.sizes[3][at], np.cumsum(self.sizes[3])
        first = np.cumsum(taken) - taken
        links = self.links[np.arange(taken.sum()) + np.repeat(ends[at] - taken - first, taken)]
        return [*map(pa.array, sizes), groups, listed(np.cumsum([0, *sizes[3]]), pa.array(links))]


def listed(limits, values: pa.Array) -> pa.ListArray:
    """Lists of neighbouring values, each from one limit to the next."""
    return pa.ListArray.from_arrays(pa.array(limits, pa.int32()), values)


def byte_level_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which writes each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + number): byte for number, byte in enumerate(others)}
    described = json.loads(vocabulary)
    tokens = {number: bytes(map(byte_of.__getitem__, token)) for token, number in described["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"].encode() for token in described["added_tokens"]}
    return [tokens.get(number, b"") for number in range(max(tokens) + 1)]


def align_documents(documents: DataFrame, byte_vocabulary: str, piece_model: bytes,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) on whole texts, each after a space.

    Returns ``place``, a number of the row, and ``doc_id``; the numbers of A tokens, B tokens, groups, links
    (overlapping tokens) and ``n_shared`` (A and B tokens in one group);
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; and ``links``, each the A id
    times the size of B's vocabulary plus the B id.  A text that is NULL, empty,
    or not given back byte for byte by both tokenizers has no tokens.  Rows that
    repeat an id are aligned each; other columns are not carried.
    """
    shared = documents.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))

    def decoded(value: bytes) -> str | None:
        try:
            return value.decode()
        except UnicodeDecodeError:
            return None

    def align(batches):
        aligner = Aligner(*shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(low, _ROWS)
                values = [value or b"" for value in rows.column("text").cast("binary").to_pylist()]
                for part in portions(values, 1 << 20):
                    columns = aligner.align([decoded(value) for value in values[part]])
                    own = rows.slice(part.start, part.stop - part.start)
                    yield pa.RecordBatch.from_arrays([own.column("place"), own.column("doc_id"), *columns], names)
        # The worker stays for other tasks, which need its memory.
        del aligner
        pa.default_memory_pool().release_unused()

    names = [field.split()[0] for field in ALIGNED.split(", ")]
    texts = documents.select(F.monotonically_increasing_id().alias("place"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(align, ALIGNED)


def link_support(aligned: DataFrame, pieces: int, frequent: int = FREQUENT) -> DataFrame:
    """Add to aligned documents how well the whole corpus supports their links.

    A link's count is how often the corpus links the same two ids.  Adds
    ``count_sum``, the sum of the counts of a document's links, and ``n_best``,
    how many of them have the highest count of their B id.  ``pieces`` is the
    size of B's vocabulary; ``aligned`` is read several times, so it should be a stored table.
    """
    links = aligned.select("place", F.explode("links").alias("link"))
    counts = materialize(aligned.sparkSession, links.groupBy("link").count(), "alignment")
    piece = (F.col("link") % pieces).alias("piece")
    # At most one row for each piece of the vocabulary.
    highest = F.broadcast(counts.groupBy(piece).agg(F.max("count").alias("highest")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    counts = counts.select("*", piece).join(highest, "piece").select("link", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    # At most ``frequent`` rows, as together they can't have more links than there are.
    often = F.broadcast(counts.where(F.col("count") * frequent >= total))
    rare = links.join(often, "link", "left_anti").join(counts.where(F.col("count") * frequent < total), "link")
    support = links.join(often, "link").unionByName(rare).groupBy("place").agg(F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    return aligned.drop("links").join(support, "place", "left").drop("place").fillna(0, ["n_best", "count_sum"])


def token_alignments(spark, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer of TOKENIZER_DIR line up on every document, with a digest of the groups."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocabulary, model = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    aligned = align_documents(read_table(spark, tables_dir, "documents"), vocabulary, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(spark, aligned.select("place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", digest.alias("groups_sha256"), "links"), "alignment")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    return link_support(stored, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")
