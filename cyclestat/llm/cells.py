"""Questions about the whole corpus, answered to groups of documents without joining word by word.

Documents are dealt into *cells* of a few megabytes of text.  A cell asks
about the distinct codes (of words, of word windows) that its documents hold:
it sorts them into *buckets* and sends one packed row per bucket.  A bucket
sees what all cells sent for its share of the codes, and answers each cell
with one packed row in the order of the question.  Only packed arrays are
shuffled, a code that fills the corpus counts once per cell, and the texts
themselves are shuffled once, however many questions follow, because Spark
reuses the exchange of the cells within one plan.

A cell and a bucket are each handled whole in one task, so their sizes are
parameters; both are numbered from the size of the input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASKED = "bucket long, cell long, codes binary, extra binary"
ANSWERS = "cell long, step int, bucket long, answer binary"

CELL_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class Cells:
    """Documents with the number of their cell, and the number of buckets that answer."""

    rows: DataFrame
    buckets: int


def deal_cells(documents: DataFrame, id_column: str, text_column: str,
               cell_bytes: int = CELL_BYTES, bucket_bytes: int = BUCKET_BYTES, carry: tuple[Column, ...] = ()) -> Cells:
    """Deal documents (``doc_id``, ``text`` and ``carry``) into cells of about ``cell_bytes`` of text each."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"), *carry)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cell = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // cell_bytes + 1))
    return Cells(texts.select(cell.alias("cell"), "*"), size // bucket_bytes + 1)


def pack_by_bucket(cell: int, buckets: np.ndarray, codes: np.ndarray, extra: np.ndarray | None = None) -> pa.Table:
    """One question row per bucket; ``codes`` must be ordered by bucket."""
    names, first = np.unique(buckets, return_index=True)
    limits = [*first.tolist(), len(codes)]
    parts = list(zip(limits, limits[1:], strict=False))
    return pa.table({
        "bucket": pa.array(names.astype(np.int64)),
        "cell": pa.array(np.full(len(names), cell, dtype=np.int64)),
        "codes": pa.array([codes[low:high].tobytes() for low, high in parts], pa.binary()),
        "extra": pa.array([b"" if extra is None else extra[low:high].tobytes() for low, high in parts], pa.binary()),
    })


def unpack(column, kind) -> tuple[np.ndarray, np.ndarray]:
    """All packed arrays of a column in one, and the length of each."""
    parts = [np.frombuffer(value, dtype=kind) for value in column.to_pylist()]
    return (np.concatenate(parts) if parts else np.zeros(0, dtype=kind)), np.array([len(part) for part in parts], dtype=np.int64)


def pack_answers(asked: pa.Table, step: int, answers: np.ndarray, lengths: np.ndarray, bits: bool = False) -> pa.Table:
    """Give each question row its slice of ``answers``; ``bits`` packs true and false eight to a byte."""
    pieces = np.split(answers, np.cumsum(lengths)[:-1]) if len(lengths) else []
    return pa.table({
        "cell": asked["cell"],
        "step": pa.array(np.full(len(lengths), step, dtype=np.int32)),
        "bucket": asked["bucket"],
        "answer": pa.array([(np.packbits(piece) if bits else piece).tobytes() for piece in pieces], pa.binary()),
    })


def read_answers(answers: pa.Table, step: int, buckets: np.ndarray, kind=None) -> np.ndarray:
    """The answers to the codes that a cell asked in ``step``, in its order; ``kind`` None unpacks bits."""
    names, counts = np.unique(buckets, return_counts=True)
    given = {b: a for s, b, a in zip(answers["step"].to_pylist(), answers["bucket"].to_pylist(),
                                     answers["answer"].to_pylist(), strict=True) if s == step}
    parts = []
    for name, count in zip(names.tolist(), counts.tolist(), strict=True):
        if kind is None:
            parts.append(np.unpackbits(np.frombuffer(given[name], dtype=np.uint8), count=count).astype(bool))
        else:
            parts.append(np.frombuffer(given[name], dtype=kind))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=kind or bool)


def ask(cells: Cells, question, answers: DataFrame | None = None, schema: str = ASKED) -> DataFrame:
    """Run ``question`` on every cell: (cell, documents) or, with earlier answers, (cell, documents, answers)."""
    grouped = cells.rows.groupBy("cell")
    if answers is None:
        return grouped.applyInArrow(lambda key, docs: question(key[0].as_py(), docs), schema)

    def with_answers(key, docs, given):
        return question(key[0].as_py(), docs, given)

    return grouped.cogroup(answers.groupBy("cell")).applyInArrow(with_answers, schema)


def answer(asked: DataFrame, reply, schema: str = ANSWERS) -> DataFrame:
    """Run ``reply`` on every bucket of questions."""
    return asked.groupBy("bucket").applyInArrow(reply, schema)
