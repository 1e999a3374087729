"""From raw documents to training ids: identify languages, deduplicate, mix sources, encode.

Each stage takes the documents that the stage before it wrote, and its
decisions take effect: what it rejects is gone for all later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestat.llm.exact_duplicates import drop_exact_duplicates
from cyclestat.llm.languages import keep_identified, page_evidence
from cyclestat.llm.mixing import repeat_by_mix
from cyclestat.llm.piece_encoding import encode_documents, model_bytes
from cyclestat.llm.simhash import keep_one_of_each_group
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the text, its page and its host agree on."""
    return keep_identified(docs, page_evidence(read_table(spark, sf_dir, "pages")))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most 3 bits."""
    return keep_one_of_each_group(docs, shingle=3, radius=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_by_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and the text that they decode to."""
    return encode_documents(docs, model_bytes()).select("doc_id", "ids", "decoded")


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct),
    ("near-duplicate removal", dissimilar),
    ("source mixing", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, writing each result before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
