"""Language identification that weighs the text against what its page and its host say.

For each language the evidence is added up as log probabilities: how likely
the text is under a byte-trigram model, how likely the declared markup
language and the address suffix are, and how common the language is on the
host.  A host of few pages leans on its domain, and that on the whole corpus.
All counts come from grouped aggregations over every document.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.llm.verdicts import keep_by_id
from cyclestat.llm.words import text_bytes
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

_SLOTS = 1 << 16
#: How many trigrams of a language the characters by chance are worth, so that a language of few texts is not held against them.
_BACKED = 1000.0
#: Languages whose counts a task holds at a time.
_HELD = 64
_LETTERS = np.array([chr(code).isalpha() for code in range(128)] + [True] * 128)


@dataclass(frozen=True)
class TextModel:
    """How much likelier hashed byte trigrams are in each language than in a row of unrelated characters.

    Stored only where a language has the trigram: its log ratio is ``unseen`` of the language, plus its
    ``gain`` if an entry from ``starts[slot]`` to ``starts[slot + 1]`` names the language.
    """

    languages: list[str]
    unseen: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def score(self, slots: np.ndarray) -> np.ndarray:
        """log ratio of a text in each language, from the slots of its trigrams; below 0, unrelated characters explain it better."""
        total = self.unseen * len(slots)
        slots, times = np.unique(slots, return_counts=True)
        first, sizes = self.starts[slots], self.starts[slots + 1] - self.starts[slots]
        ends = np.cumsum(sizes)
        if len(ends) and ends[-1]:
            entries = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
            total += np.bincount(self.language[entries], self.gain[entries] * np.repeat(times, sizes), len(total))
        return total


def trigrams(text: bytes) -> np.ndarray:
    """Slots of the byte trigrams of a lower-cased text between spaces."""
    codes = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64)
    joined = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return _slot(joined)


def _slot(joined: np.ndarray) -> np.ndarray:
    return ((joined * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def unrelated(letters: np.ndarray) -> np.ndarray:
    """Probability of each slot where bytes follow each other by chance, each as often as ``letters`` counts it."""
    share = (letters + 0.5) / (letters + 0.5).sum()
    pairs, chance = np.arange(1 << 16, dtype=np.uint32), np.outer(share, share).ravel()
    total = np.zeros(_SLOTS)
    for last in range(256):
        total += np.bincount(_slot(pairs | np.uint32(last << 16)), chance * share[last], _SLOTS)
    return total


def learn_texts(documents: DataFrame) -> TextModel:
    """Count trigrams per declared language over all rows of ``text`` and ``declared``; the model grows with the languages."""
    def count(batches):
        seen = {}

        def found():
            for name, counts in seen.items():
                slots = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])], ["name", "slot", "seen"])
            seen.clear()

        for batch in batches:
            for text, name in zip(text_bytes(batch.column("text")), batch.column("declared").to_pylist(), strict=True):
                if name not in seen:
                    if len(seen) == _HELD:
                        yield from found()
                    seen[name] = np.zeros(_SLOTS, dtype=np.int64)
                slots = trigrams(text)
                np.add.at(seen[name], slots, 1)
        yield from found()

    def count_letters(batches):
        letters = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                letters += np.bincount(np.frombuffer(b" " + text.lower(), dtype=np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(letters)], ["letter", "seen"])

    found = documents.select("text").mapInArrow(count_letters, "letter long, seen long").groupBy("letter").agg(F.sum("seen").alias("seen")).toPandas()
    letters = np.bincount(found["letter"].to_numpy(dtype=np.int64), found["seen"].to_numpy(dtype=np.float64), 256)
    chance = unrelated(letters)

    named = documents.where("declared IS NOT NULL").select("text", "declared")
    languages = sorted(row["declared"] for row in named.select("declared").distinct().collect())
    totals = (named.mapInArrow(count, "name string, slot long, seen long").groupBy("name", "slot").agg(F.sum("seen").alias("seen"))
              .select(F.array_position(_constant(languages, "string"), F.col("name")).alias("language"), "slot", "seen").toPandas().sort_values(["slot", "language"]))
    language, slot = totals["language"].to_numpy(dtype=np.int64) - 1, totals["slot"].to_numpy(dtype=np.int64)
    seen = totals["seen"].to_numpy(dtype=np.float64)
    size = np.bincount(language, seen, len(languages))
    return TextModel(languages, np.log(_BACKED / (size + _BACKED)), np.searchsorted(slot, np.arange(_SLOTS + 1)),
                     language.astype(np.int32), np.log1p(seen / (_BACKED * chance[slot])).astype(np.float32))


def _constant(values: list, kind: str) -> Column:
    """A list as one constant, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def language_of_tag(column: str) -> Column:
    """The language of a tag such as ``en-US`` or ``EN``, here ``en``; NULL if the text is no language tag."""
    tag = F.lower(F.trim(F.col(column).cast("string")))
    return F.nullif(F.regexp_extract(tag, r"^([a-z0-9]{1,8})(?:[-_][a-z0-9_-]*)?$", 1), F.lit(""))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``id`` of the document a page shows (the last number in its path), with ``host`` and ``markup`` language.

    Of several pages of a document the one with the smallest ``page_id`` counts.
    """
    found = pages.select(
        "page_id", F.try_to_number(F.regexp_extract("url", r"/(\d{1,18})(?:[/.][^?#]*)?(?:[?#].*)?$", 1), F.lit("9" * 18)).cast("long").alias("id"),
        F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#:]+)", 1)).alias("host"),
        F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("markup"))
    first = found.where("id IS NOT NULL").groupBy("id").agg(F.min_by(F.struct("host", "markup"), "page_id").alias("page"))
    return first.select("id", F.nullif("page.host", F.lit("")).alias("host"), F.nullif("page.markup", F.lit("")).alias("markup"))


def identify_languages(documents: DataFrame, pages: DataFrame | None = None, id_column: str = "doc_id",
                       text_column: str = "text", declared_column: str = "lang", host_column: str = "source",
                       weight: int = 60, trust: float = 0.9, strength: float = 20.0, least: float = 0.5,
                       foreign: float = 0.01) -> DataFrame:
    """The most probable language of each document and whether it is accepted.

    ``pages`` (see :func:`page_evidence`) tells host and markup language; where
    a document has no page, its declared language and ``host_column`` stand
    in.  Neighbouring trigrams are not independent, so a text weighs as much
    as ``weight`` of them at most.  ``trust`` is the share of declarations taken
    to be right, ``strength`` how many pages the next wider prior is worth,
    ``foreign`` the share of texts expected in none of the declared languages.

    Returns ``doc_id``, ``language``, ``confidence`` and ``accepted``.  A text without
    letters, empty or NULL is rejected with a NULL language, and so is one
    whose best language has a probability below ``least``, also because
    characters in a row by chance explain the text better.  Rows that share an id
    share the page; other columns are not carried.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                             language_of_tag(declared_column).alias("declared"), F.col(host_column).cast("string").alias("place"))
    model = learn_texts(texts)
    names, size = model.languages, len(model.languages)
    # Pickled with its class, so that executors need not have this package.
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def likelihoods(batches):
        model = cloudpickle.loads(shared.value)
        for batch in batches:
            scores = []
            for text in text_bytes(batch.column("text")):
                if not _LETTERS[np.frombuffer(text, dtype=np.uint8)].any():
                    scores.append(None)
                    continue
                slots = trigrams(text)
                total = model.score(slots)
                scores.append(total * (min(weight, len(slots)) / len(slots)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("declared"), batch.column("place"),
                                              pa.array(scores, pa.list_(pa.float64()))], ["id", "declared", "place", "scores"])

    rows = materialize(spark, texts.mapInArrow(likelihoods, "id long, declared string, place string, scores array<double>"), "languages")
    if not size:
        return rows.select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("confidence"), F.lit(False).alias("accepted"))
    if pages is None:
        rows = rows.withColumns({"host": F.lit(None).cast("string"), "markup": F.lit(None).cast("string")})
    else:
        rows = rows.join(pages, "id", "left")
    host = F.coalesce("host", "place", F.lit(""))
    rows = rows.select("id", "scores", F.coalesce("markup", "declared").alias("declared"), host.alias("host"),
                       F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0).alias("domain"), F.regexp_extract(host, r"\.([^.]*)$", 1).alias("suffix"))

    every = _constant(names, "string")
    counts = materialize(spark, rows.groupBy("host", "domain", "suffix", "declared").agg(F.count(F.lit(1)).alias("n")), "languages")

    def summed(*level: str) -> DataFrame:
        found = F.collect_list(F.when(F.col("declared").isNotNull(), F.struct("declared", "n")))
        each = counts.groupBy(*level, "declared").agg(F.sum("n").alias("n")).groupBy(*level).agg(F.map_from_entries(found).alias("found"))
        return each.select(*level, F.transform(every, lambda name: F.coalesce(F.col("found")[name], F.lit(0))).alias("seen"))

    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, b: a + b)
    overall = [float(n or 0) + 1 for n in (summed().first() or [[0] * size])[0]]
    corpus = _constant([n / sum(overall) for n in overall], "double")

    def smoothed(wider: Column) -> Column:
        return F.zip_with("seen", wider, lambda n, p: (n + strength * p) / (total("seen") + strength))

    domains = summed("domain").select("domain", smoothed(corpus).alias("wider"))
    hosts = summed("host", "domain").join(domains, "domain").select("host", smoothed(F.col("wider")).alias("prior"))
    # How likely the suffix is given the language: Bayes' rule turns shares within the suffix around.
    suffixes = summed("suffix").select("suffix", F.zip_with(smoothed(corpus), corpus, lambda p, q: p / q).alias("address"))

    other = (1 - trust) / max(size - 1, 1)
    rows = rows.withColumn("known", F.coalesce(F.array_contains(every, F.col("declared")), F.lit(False)))
    markup = F.transform(every, lambda name: F.when(~F.col("known"), 0.0)
                         .when(F.col("declared") == name, math.log(trust)).otherwise(math.log(max(other, 1e-9))))
    add = lambda a, b: a + b
    fused = rows.join(hosts, "host").join(suffixes, "suffix").withColumn(
        "scores", F.zip_with(F.zip_with("scores", markup, add), F.zip_with("prior", "address", lambda p, q: F.log(p) + F.log(q)), add))
    best = F.array_max("scores")
    language = F.when(best.isNotNull(), F.element_at(every, F.array_position("scores", best).cast("int")))
    # A text in no known language is declared as any of them by mistake.
    none = F.when(F.col("known"), math.log(max((1 - trust) / size, 1e-9))).otherwise(0.0) + math.log(foreign)
    confidence = 1 / (total(F.transform("scores", lambda score: F.exp(score - best))) + F.exp(none - best))
    return fused.select(F.col("id").alias("doc_id"), language.alias("language"),
                        confidence.alias("confidence"), F.coalesce(confidence >= least, F.lit(False)).alias("accepted"))


def keep_identified(documents: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    return keep_by_id(documents, identify_languages(documents, pages).select("doc_id", F.col("accepted").alias("kept")))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, from its text and the page that shows it."""
    return identify_languages(read_table(spark, tables_dir, "documents"), page_evidence(read_table(spark, tables_dir, "pages")))
