"""Substring deduplication: remove passages that an earlier document already has.

Two documents share a passage of ``window`` words at word ``i`` of one and
word ``j`` of the other.  A difference cover modulo 7 holds, for any two
residues, a common shift that takes both into the cover.  So the two copies
have, within their first 7 words, a short run of words that starts at a cover
position in either document.  Only such anchors, three in seven, are compared
across the corpus.  Around those found in several documents the match is then
extended to the whole window, and full windows are compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.llm import cells
from cyclestat.llm.words import text_bytes, window_codes, word_codes
from cyclestat.sources.tables import read_table

PERIOD = 7
COVER = (0, 1, 3)
_LAST_ID = np.iinfo(np.int64).max


class _Passages:
    """The words, anchors and windows of one cell of documents."""

    def __init__(self, documents: pa.Table, window: int, buckets: int):
        self.window, self.buckets = window, np.uint64(buckets)
        self.texts = text_bytes(documents["text"])
        ids = documents["doc_id"].fill_null(_LAST_ID).to_numpy().astype(np.int64)
        self.codes, self.counts, _ = word_codes(self.texts)
        self.ids = np.repeat(ids, self.counts)
        first = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(self.codes)) - np.repeat(first, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor keys, where each anchor starts, its key's number, and keys of several documents."""
        width = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= width)
                            & (self.left + self.place >= self.window))
        codes = window_codes(self.codes, width, 2, at)
        keys = ((codes >> np.uint64(32)) % self.buckets << np.uint64(32)) | (codes & np.uint64(0xFFFFFFFF))
        distinct, group = np.unique(keys, return_inverse=True)
        low, high = np.full(len(distinct), _LAST_ID), np.full(len(distinct), np.iinfo(np.int64).min)
        np.minimum.at(low, group, self.ids[at])
        np.maximum.at(high, group, self.ids[at])
        return distinct, at, group, low < high

    def windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows that hold a shared anchor: starts, group numbers; and per group bucket, code, smallest id."""
        reach = np.concatenate([[0], np.cumsum(np.bincount(shared, minlength=len(self.codes)))])
        end = np.minimum(np.arange(len(self.codes)) + PERIOD, len(self.codes))
        at = np.flatnonzero((reach[end] > reach[:-1]) & (self.left >= self.window))
        codes = window_codes(self.codes, self.window, 3, at)
        buckets = window_codes(self.codes, self.window, 4, at) % self.buckets
        order = np.lexsort((self.ids[at], codes, buckets))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(codes[order]) != 0) | (np.diff(buckets[order]) != 0)
        group = np.empty(len(at), dtype=np.int64)
        group[order] = np.cumsum(new) - 1
        firsts = order[new]
        return at, group, buckets[firsts], codes[firsts], self.ids[at][firsts]


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 13, cell_bytes: int = cells.CELL_BYTES,
                             bucket_bytes: int = cells.BUCKET_BYTES) -> DataFrame:
    """Remove each word covered by a window of words that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    kept joined by single spaces.  Windows are judged on the input.  A NULL or
    empty text has no words and an empty result; a document whose id is NULL
    comes after all others; rows that repeat an id do not remove each other's
    words; other columns are not carried.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must be at least {PERIOD + 1} words")
    dealt = cells.deal_cells(documents, id_column, text_column, cell_bytes, bucket_bytes)
    buckets = dealt.buckets

    def ask_anchors(cell, docs):
        keys, _, _, _ = _Passages(docs, window, buckets).anchors()
        return cells.pack_by_bucket(cell, keys >> np.uint64(32), keys.astype(np.uint32))

    def find_anchors(asked):
        codes, lengths = cells.unpack(asked["codes"], np.uint32)
        distinct, counts = np.unique(codes, return_counts=True)
        return cells.pack_answers(asked, 1, np.isin(codes, distinct[counts > 1]), lengths, bits=True)

    def shared_windows(passages, answers):
        keys, at, group, several = passages.anchors()
        several |= cells.read_answers(answers, 1, keys >> np.uint64(32))
        return passages.windows(at[several[group]])

    def ask_windows(cell, docs, answers):
        _, _, bucket, codes, ids = shared_windows(_Passages(docs, window, buckets), answers)
        return cells.pack_by_bucket(cell, bucket, codes, ids)

    def find_earlier(asked):
        codes, lengths = cells.unpack(asked["codes"], np.uint64)
        ids, _ = cells.unpack(asked["extra"], np.int64)
        _, group = np.unique(codes, return_inverse=True)
        smallest = np.full(len(codes), _LAST_ID)
        np.minimum.at(smallest, group, ids)
        return cells.pack_answers(asked, 2, smallest[group] < ids, lengths, bits=True)

    def cut(cell, docs, answers):
        passages = _Passages(docs, window, buckets)
        at, group, bucket, _, ids = shared_windows(passages, answers)
        earlier = cells.read_answers(answers, 2, bucket)
        starts = at[earlier[group] | (passages.ids[at] > ids[group])]
        total = len(passages.codes)
        cover = np.bincount(starts, minlength=total + 1) - np.bincount(starts + window, minlength=total + 1)
        keep = np.cumsum(cover)[:total] == 0
        kept, removed, low = [], [], 0
        for text, count in zip(passages.texts, passages.counts.tolist(), strict=True):
            flags = keep[low:low + count]
            removed.append(count - int(flags.sum()))
            kept.append(b" ".join(compress(text.split(), flags.tolist()) if removed[-1] else text.split()))
            low += count
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(passages.counts.astype(np.int64)),
                         "n_removed": pa.array(removed, pa.int64()),
                         "text": pa.array(kept, pa.binary()).cast(pa.string(), safe=False)})

    anchors = cells.answer(cells.ask(dealt, ask_anchors), find_anchors)
    windows = cells.answer(cells.ask(dealt, ask_windows, anchors), find_earlier)
    return cells.ask(dealt, cut, anchors.unionByName(windows), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 words that an earlier document has, as counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
