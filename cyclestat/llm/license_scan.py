"""Finding licences in documents by voting on diagonals.

Every run of three words in a document is joined with the places at which the
licence wordings have the same run.  A match at word ``i`` of the document and
word ``j`` of the wording votes for diagonal ``i - j``, the place where the
wording would start.  Whole copies put all their votes on one diagonal; a word
added or left out moves the rest to a diagonal close by, so neighbouring
diagonals are merged.  Each span found this way is then verified: it stays if
enough of the wording's words, and of the span's own, take part in a match.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.llm.license_texts import NAMES, PHRASES, TEXTS
from cyclestat.llm.words import NOT_LETTERS_OR_DIGITS, portions, text_bytes, window_codes, word_codes
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

RUN = 3
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_SCANNED = "place long, doc_id long, n_words long, runs array<long>"


def runs_of_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A code for each run of three words of lower-cased texts, and the number of words of each text.

    The codes of a text come after a 0, which stands for the text itself.
    """
    codes, counts, _ = word_codes([text.translate(_LOWER) for text in texts], breaks=NOT_LETTERS_OR_DIGITS)
    starts = np.cumsum(counts) - counts
    own = np.maximum(counts - RUN + 1, 0)
    first = np.cumsum(own + 1) - own - 1
    at = np.repeat(starts - first - 1, own + 1) + np.arange(int((own + 1).sum()))
    runs = np.zeros(len(at), dtype=np.int64)
    inside = np.ones(len(at), dtype=bool)
    inside[first] = False
    runs[inside] = window_codes(codes, RUN, 5, at[inside]).view(np.int64)
    return runs, counts


def wordings_table(spark: SparkSession, names: Mapping[str, str], phrases: Mapping[str, str], texts: Mapping[str, str], least: float) -> DataFrame:
    """One row for each run of each wording, and one, without a wording, for the code that every document has."""
    rows = [(0, None, None, None, None, None, None, None)]
    kinds = [(item, True, 1.0) for item in names.items()] + [(item, False, 1.0) for item in phrases.items()] + [(item, False, least) for item in texts.items()]
    for number, ((wording, label), is_name, share) in enumerate(kinds):
        runs, counts = runs_of_words([wording.encode()])
        if counts[0] < RUN:
            raise ValueError(f"a wording needs at least {RUN} words: {wording!r}")
        slack = int((1 - share) * counts[0])
        rows += [(run, number, at, label, is_name, int(counts[0]), slack, share) for at, run in enumerate(runs[1:].tolist())]
    schema = pa.schema([("run", pa.int64()), ("wording", pa.int32()), ("position", pa.int32()), ("label", pa.string()),
                        ("is_name", pa.bool_()), ("words", pa.int32()), ("slack", pa.int32()), ("least", pa.float64())])
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema))


def find_licences(documents: DataFrame, names: Mapping[str, str] = NAMES, phrases: Mapping[str, str] = PHRASES,
                  texts: Mapping[str, str] = TEXTS, least: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find wordings of licences in whole texts: ``names`` and ``phrases`` word for word, ``texts`` with small changes.

    Returns the documents (``place``, a number of the row, ``doc_id``,
    ``n_words``) and the spans found (``place``, ``label``, ``is_name``, ``first``
    and ``last`` word, ``share`` of the words that match).  A NULL text counts as
    empty and has no spans; rows that repeat an id are scanned each; other
    columns are not carried.  Wordings map to labels and have three words or more.
    """
    def scan(batches):
        for batch in batches:
            values = text_bytes(batch.column("text"))
            for part in portions(values):
                runs, counts = runs_of_words(values[part])
                limits = np.concatenate([[0], np.cumsum(np.maximum(counts - RUN + 1, 0) + 1)]).astype(np.int32)
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("place"), rows.column("doc_id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(limits, runs)],
                    ["place", "doc_id", "n_words", "runs"])

    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("place"), F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
    runs = rows.mapInArrow(scan, _SCANNED).select("place", "doc_id", "n_words", F.posexplode("runs").alias("at", "run"))
    # As many rows as the wordings have words, whatever the documents hold.
    wordings = F.broadcast(wordings_table(spark, names, phrases, texts, least))
    matches = materialize(spark, runs.join(wordings, "run").drop("run"), "licences")
    return matches.where("wording IS NULL").select("place", "doc_id", "n_words"), _verified_spans(matches.where("wording IS NOT NULL"))


def _verified_spans(matches: DataFrame) -> DataFrame:
    wording = ["place", "wording", "label", "is_name", "words", "slack", "least"]
    votes = matches.groupBy(*wording, (F.col("at") - 1 - F.col("position")).alias("diagonal")).agg(F.collect_list("position").alias("positions"))
    by_diagonal = Window.partitionBy("place", "wording").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("slack"), F.lit(True))
    merged = votes.withColumn("apart", apart).withColumn("span", F.sum(F.col("apart").cast("int")).over(by_diagonal))

    def covered(starts):
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda start: F.sequence(start, start + RUN - 1)))))

    starts = F.transform("positions", lambda position: position + F.col("diagonal"))
    spans = merged.groupBy(*wording, "span").agg(
        F.flatten(F.collect_list("positions")).alias("positions"), F.flatten(F.collect_list(starts)).alias("starts"))
    spans = spans.select("*", F.array_min("starts").alias("first"), (F.array_max("starts") + RUN - 1).alias("last"))
    share = F.least(covered(F.col("positions")) / F.col("words"), covered(F.col("starts")) / (F.col("last") - F.col("first") + 1))
    return spans.withColumn("share", share).where("share >= least").select("place", "label", "is_name", "first", "last", "share")


def licence_labels(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document: what :func:`find_licences` found in it."""
    name = lambda column: F.when(F.col("is_name"), F.col(column))
    listed = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = spans.groupBy("place").agg(
        F.count_if("is_name").alias("n_base"), F.min(name("first")).cast("long").alias("first_word"), F.max(name("first")).cast("long").alias("last_word"),
        listed(name("label")).alias("base_labels"), listed("label").alias("labels"), F.max("share").alias("score"))
    return documents.join(found, "place", "left").drop("place").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licences(spark, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    return licence_labels(*find_licences(read_table(spark, tables_dir, "documents")))
