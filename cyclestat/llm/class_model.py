"""Scoring texts with a Brown class-based bigram model learned from the corpus.

The probability of a word is that of its class after the class of the word
before it, times that of the word within its class.  Words are dealt to
classes by exchange clustering, in two steps:

1. The classes are laid out on units: frequent words, and groups of other words
   that share their last letters.  One unit after another moves to the class
   that raises the likelihood of the corpus most, until none moves.  The table
   of unit pairs has a fixed size whatever the corpus, so one place can hold it.
2. Every single word of the corpus moves to the class that suits the words
   before and after it best.  These counts grow with the corpus and stay
   distributed (see :mod:`cyclestat.llm.cells`).

A word never seen in training belongs to the class of its last letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.llm import cells
from cyclestat.llm.words import portions, text_bytes, word_codes
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

ADDED = 0.1
_ENDING = 3
_TOTALS = 1024
_BLOCK = 8192
_ASKED = np.dtype([("count", "<i8"), ("near", "<u2"), ("class", "u1")])
_NEAR = np.dtype([("place", "<u2"), ("count", "<u4")])
_ANSWERED = np.dtype([("count", "<i8"), ("class", "u1")])
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, words double, line binary"


@dataclass(frozen=True)
class Units:
    """What is clustered: frequent words (sorted codes), groups of word endings, and the end of a text."""

    frequent: np.ndarray
    endings: int

    @property
    def end(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, codes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        units = len(self.frequent) + endings % self.endings
        if len(self.frequent):
            place = np.minimum(np.searchsorted(self.frequent, codes), len(self.frequent) - 1)
            units = np.where(self.frequent[place] == codes, place, units)
        return units

    def with_ends(self, units: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The units of all texts in a row, each text closed by the end unit."""
        return np.insert(units, np.cumsum(counts), self.end)


def _tokens(column) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    texts = [text.lower() for text in text_bytes(column)]
    return texts, *word_codes(texts, tail=_ENDING)


def _lowered(batch: pa.RecordBatch):
    """Word codes, counts and endings of a batch of texts, A to Z lower-cased, a few megabytes at a time."""
    texts = text_bytes(batch.column("text"))
    for part in portions(texts):
        yield word_codes([text.lower() for text in texts[part]], tail=_ENDING)


def frequent_words(texts: DataFrame, count: int) -> np.ndarray:
    """Sorted codes of about the ``count`` most frequent words.

    Each portion of text reports words that hold at least one in 100 x count
    of its words, which bounds the report and misses no word that is among
    the most frequent of the corpus.
    """
    def common(batches):
        for batch in batches:
            for codes, _, _ in _lowered(batch):
                words, seen = np.unique(codes, return_counts=True)
                often = seen * 100 * count >= len(codes)
                yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(seen[often])], ["word", "seen"])

    totals = texts.select("text").mapInArrow(common, "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    top = totals.orderBy(F.desc("seen"), "word").limit(count).select("word").toPandas()
    return np.sort(top["word"].to_numpy(dtype=np.int64).view(np.uint64))


def unit_pairs(texts: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one; the end of a text also stands before its first word."""
    size = units.end + 1

    def count(batches):
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for codes, counts, endings in _lowered(batch):
                line = units.with_ends(units.of(codes, endings), counts)
                pairs += np.bincount(np.concatenate([[units.end], line[:-1]]) * size + line, minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "seen"])

    found = texts.select("text").mapInArrow(count, "pair long, seen long").groupBy("pair").agg(F.sum("seen").alias("seen")).toPandas()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy(dtype=np.int64)] = found["seen"].to_numpy(dtype=np.float64)
    return table.reshape(size, size)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Class of each unit by exchange clustering; the last unit keeps the last class to itself."""
    units = len(pairs)
    order = np.argsort(-pairs.sum(axis=0)[:-1], kind="stable")
    member = np.full(units, classes - 1)
    member[order] = np.arange(units - 1) % (classes - 1)
    one_hot = np.eye(classes)
    between = one_hot[member].T @ pairs @ one_hot[member]
    for _ in range(rounds):
        moved = 0
        for unit in order:
            own, old = pairs[unit, unit], member[unit]
            after = np.bincount(member, weights=pairs[unit], minlength=classes)
            before = np.bincount(member, weights=pairs[:, unit], minlength=classes)
            if not after.any() and not before.any():
                continue
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            gain = (_xlogx(between + after) - _xlogx(between)).sum(axis=1)
            gain += (_xlogx(between + before[:, None]) - _xlogx(between)).sum(axis=0)
            inner = np.diag(between)
            gain += _xlogx(inner + after + before + own) - _xlogx(inner + after) - _xlogx(inner + before) + _xlogx(inner)
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            gain -= _xlogx(rows + after.sum() + own) - _xlogx(rows) + _xlogx(columns + before.sum() + own) - _xlogx(columns)
            new = int(np.argmax(gain[:-1]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            member[unit] = new
            moved += new != old
        if not moved:
            break
    return member


def class_pairs(pairs: np.ndarray, member: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one, from the pairs of their members."""
    one_hot = np.eye(classes)[member]
    return one_hot.T @ pairs @ one_hot


def transitions(between: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each class, smoothed towards how frequent the class is."""
    overall = (between.sum(axis=0) + 1) / (between.sum() + len(between))
    return np.log10((between + overall) / (between.sum(axis=1, keepdims=True) + 1))


def best_classes(near: np.ndarray, old: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class that suits each word best, by the classes of its neighbours.

    A row of ``near`` counts the classes before the word, then those after it.
    ``old`` is the word's class so far, which is judged without the word's own
    share in it, like the others.  The last class is left to the end of a text.
    """
    classes = len(between)
    before, after = near[:, :classes], near[:, classes:]
    count, rows = before.sum(axis=1), np.arange(len(near))
    sizes, totals = between.sum(axis=0), between.sum(axis=1)
    overall = (sizes + 1) / (sizes.sum() + classes)
    follow = transitions(between)
    fit = before @ follow + after @ follow.T - count[:, None] * np.log10(sizes + count[:, None] + 1)
    left = np.maximum(between[old] - after, 0)
    came = np.maximum(between[:, old].T - before, 0)
    own = (after * np.log10((left + overall) / (left.sum(axis=1, keepdims=True) + 1))).sum(axis=1)
    own += (before * np.log10((came + overall[old][:, None]) / (totals + 1))).sum(axis=1)
    fit[rows, old] = own - count * np.log10(np.maximum(sizes[old], count) + 1)
    return np.argmax(fit[:, :-1], axis=1)


def _steps(line: np.ndarray, classes: int) -> np.ndarray:
    """Number of the pair that each token makes with the one before it; the end of a text precedes the next."""
    return np.concatenate([[classes - 1], line[:-1]])[:len(line)].astype(np.int64) * classes + line


def _lines(batch: pa.RecordBatch):
    """Rows of a batch with their token classes in one array, a few megabytes at a time."""
    lines = batch.column("line").to_pylist()
    for part in portions(lines):
        yield part, np.frombuffer(b"".join(lines[part]), dtype=np.uint8)


def counted_pairs(scored: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one in the training texts."""
    def count(batches):
        pairs = np.zeros(classes * classes, dtype=np.int64)
        for batch in batches:
            for _, line in _lines(batch):
                pairs += np.bincount(_steps(line, classes), minlength=len(pairs))
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "seen"])

    found = (scored.where("NOT held_out").select("line").mapInArrow(count, "pair long, seen long")
             .groupBy("pair").agg(F.sum("seen").alias("seen")).toPandas())
    table = np.zeros(classes * classes)
    table[found["pair"].to_numpy(dtype=np.int64)] = found["seen"].to_numpy(dtype=np.float64)
    return table.reshape(classes, classes)


def score_texts(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                classes: int = 64, frequent: int = 768, endings: int = 255) -> DataFrame:
    """Score whole texts with a class-based bigram model learned from the rows that are not ``held_out``.

    Words are lower-cased (A to Z only); each text ends with an end token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word frequencies alone), ``score`` (log10 probability under the
    model) and ``perplexity``.  A NULL text is empty and scores its end token;
    a NULL ``held_out`` counts as false; repeated rows are scored and learned
    from each; other columns are not carried.  ``frequent`` and ``endings`` set
    how finely the classes are laid out before single words move; there are at
    most 255 ``classes``.
    """
    flag = F.coalesce(held_out, F.lit(False)).alias("held_out")
    training = documents.select(F.col(text_column).cast("string").alias("text"), flag).where(~F.col("held_out"))
    units = Units(frequent_words(training, frequent), endings)
    pairs = unit_pairs(training, units)
    member = exchange_classes(pairs, classes)
    layout = class_pairs(pairs, member, classes)
    train_tokens, ends = int(pairs.sum()), int(pairs[:, units.end].sum())

    dealt = cells.deal_cells(documents, id_column, text_column, carry=(flag,))
    buckets = np.uint64(dealt.buckets)

    def vocabulary(docs):
        _, codes, counts, ending = _tokens(docs["text"])
        words, first, place = np.unique(codes, return_index=True, return_inverse=True)
        order = np.argsort(words % buckets, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return counts, words[order], rank[place], member[units.of(words, ending[first])][order]

    def ask_counts(cell, docs):
        counts, words, place, classes_of = vocabulary(docs)
        train = np.repeat(~docs["held_out"].to_numpy().astype(bool), counts)
        line = np.insert(classes_of[place], np.cumsum(counts), classes - 1)
        at = np.arange(len(place)) + np.repeat(np.arange(len(counts)), counts)
        sides = np.concatenate([line[at - 1], classes + line[at + 1]])[np.tile(train, 2)]
        near, times = np.unique(np.tile(place[train], 2) * 2 * classes + sides, return_counts=True)
        asked = np.zeros(len(words), dtype=_ASKED)
        asked["count"] = np.bincount(place[train], minlength=len(words))
        asked["near"] = np.bincount(near // (2 * classes), minlength=len(words))
        asked["class"] = classes_of
        beside = np.zeros(len(near), dtype=_NEAR)
        beside["place"], beside["count"] = near % (2 * classes), times
        table = cells.pack_by_bucket(cell, words % buckets, words, asked)
        _, first = np.unique(words % buckets, return_index=True)
        limits = np.concatenate([[0], np.cumsum(asked["near"], dtype=np.int64)])[[*first, len(words)]].tolist()
        parts = [beside[low:high].tobytes() for low, high in zip(limits, limits[1:], strict=False)]
        return table.append_column("near", pa.array(parts, pa.binary()))

    def settle(asked):
        codes, lengths = cells.unpack(asked["codes"], np.uint64)
        given, _ = cells.unpack(asked["extra"], _ASKED)
        beside, _ = cells.unpack(asked["near"], _NEAR)
        _, first, group = np.unique(codes, return_index=True, return_inverse=True)
        settled = np.zeros(len(first), dtype=_ANSWERED)
        settled["count"] = np.bincount(group, weights=given["count"], minlength=len(first))
        settled["class"] = given["class"][first]
        word = np.repeat(group, given["near"])
        order = np.argsort(word, kind="stable")
        word, beside = word[order], beside[order]
        for low in range(0, len(first), _BLOCK):
            size = min(_BLOCK, len(first) - low)
            part = slice(*np.searchsorted(word, [low, low + size]))
            near = np.bincount((word[part] - low) * 2 * classes + beside["place"][part], weights=beside["count"][part],
                               minlength=size * 2 * classes).reshape(size, 2 * classes)
            trained = np.flatnonzero(settled["count"][low:low + size])
            settled["class"][low + trained] = best_classes(near[trained], settled["class"][low + trained], layout)
        known = np.bincount(settled["class"][settled["count"] > 0], minlength=classes).astype(np.int64)
        answers = cells.pack_answers(asked, 1, settled[group], lengths)
        # Sizes of the vocabulary go to cells of their own, below zero.
        bucket = asked["bucket"][0].as_py()
        totals = pa.table([[-1 - bucket % _TOTALS], [2], [bucket], [known.tobytes()]], schema=answers.schema)
        return pa.concat_tables([answers, totals])

    def score(cell, docs, answers):
        if cell < 0:
            known = sum(np.frombuffer(part, dtype=np.int64) for part in answers["answer"].to_pylist())
            return pa.table({"doc_id": pa.array([None], pa.int64()), "held_out": pa.array([None], pa.bool_()), "n_tokens": [-1],
                             "n_known": [0], "words": [0.0], "line": pa.array([known.tobytes()], pa.binary())})
        counts, words, place, _ = vocabulary(docs)
        found = cells.read_answers(answers, 1, words % buckets, _ANSWERED)[place]
        tokens = counts + 1
        line = np.insert(found["class"], np.cumsum(counts), classes - 1)
        seen = np.insert(found["count"], np.cumsum(counts), ends)
        limits = [0, *np.cumsum(tokens).tolist()]
        sums = [np.add.reduceat(x, limits[:-1]) for x in (np.log10(seen + ADDED), (seen > 0).astype(np.int64))]
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": pa.array(tokens.astype(np.int64)),
                         "n_known": pa.array(sums[1]), "words": pa.array(sums[0]),
                         "line": pa.array([line[low:high].tobytes() for low, high in zip(limits, limits[1:], strict=False)], pa.binary())})

    asked = cells.ask(dealt, ask_counts, schema=f"{cells.ASKED}, near binary")
    scored = materialize(documents.sparkSession, cells.ask(dealt, score, cells.answer(asked, settle), _SCORED), "class_model")
    rows = scored.where("n_tokens > 0")
    between = counted_pairs(rows, classes)
    known = np.zeros(classes)
    for part, in scored.where("n_tokens < 0").select("line").toLocalIterator():
        known += np.frombuffer(part, dtype=np.int64)
    # The end token is known where there is any training text; no cell asks for it.
    known[-1] += ends > 0
    costs = (transitions(between) - np.log10(between.sum(axis=0) + ADDED * (known + 1))).ravel()

    def add_steps(batches):
        for batch in batches:
            tokens = batch.column("n_tokens").to_numpy()
            sums = [np.add.reduceat(costs[_steps(line, classes)], np.cumsum(tokens[part]) - tokens[part]) for part, line in _lines(batch)]
            kept = batch.drop_columns(["line"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.concatenate([*sums, np.zeros(0)]))], [*kept.schema.names, "steps"])

    base = F.col("words") - F.col("n_tokens") * float(np.log10(train_tokens + ADDED * (known.sum() + 1)))
    return (rows.mapInArrow(add_steps, _SCORED.replace("line binary", "steps double"))
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (F.col("words") + F.col("steps")).alias("score"))
            .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))))


def class_model_scores(spark, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside one tenth, chosen by a checksum of the id."""
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10
    return score_texts(read_table(spark, tables_dir, "documents"), tenth == 0)
