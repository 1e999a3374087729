"""SentencePiece encoding that keeps, for every piece, the bytes of the source text it stands for.

A text is first normalised through the model's compiled character map: at
each position the longest prefix in the map is replaced, and the source offset
of every byte written is recorded.  The normalised text is then segmented by
the sentencepiece library, a word at a time where the vocabulary allows it, so
that a word is segmented once per task however often it occurs.  The offsets
carry each piece back to its span in the source.
"""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cyclestat.sources.tables import read_table

SPACE = "▁"
_REPLACEMENT = "�".encode()
_CACHED_WORDS = 200_000
_BYTE, _USER_DEFINED = 6, 4


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 prefixes, then their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``text[start:]`` in the map."""
        units, found = self.units, None
        if not units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(units[0])
        for end in range(start, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = end + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


@dataclass(frozen=True)
class Normaliser:
    """Normalises texts as a model's specification says, with the source offset of every byte."""

    characters: CharacterMap
    dummy_prefix: bool
    single_spaces: bool
    escape: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes and, for each of them and the end, the offset in ``text``."""
        space = SPACE.encode() if self.escape else b" "
        if not text:
            return b"", np.zeros(1, dtype=np.int64)
        if self.characters.units or self.single_spaces:
            written, offsets = self._walk(text, space)
            if not written:
                return b"", np.full(1, len(text))
        else:
            source = np.frombuffer(text, dtype=np.uint8)
            offsets = np.append(np.repeat(np.arange(len(text)), np.where(source == 32, len(space), 1)), len(text))
            written = text.replace(b" ", space)
        if self.dummy_prefix:
            written, offsets = space + written, np.concatenate([np.full(len(space), offsets[0]), offsets])
        return written, offsets

    def _walk(self, text: bytes, space: bytes) -> tuple[bytes, np.ndarray]:
        written, offsets, at, after_space = bytearray(), [], 0, self.single_spaces
        while at < len(text):
            found = self.characters.longest_prefix(text, at)
            if found is None:
                width = 1 + sum(text[at] >= limit for limit in (0xC0, 0xE0, 0xF0))
                found = width, text[at:at + width]
                if text[at] >= 0x80 and not found[1].decode(errors="ignore"):
                    found = 1, _REPLACEMENT
            width, new = found
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = self.single_spaces and new.endswith(b" ")
                new = new.replace(b" ", space)
                written += new
                offsets += [at] * len(new) if new != text[at:at + width] else range(at, at + width)
            at += width
        offsets.append(at)
        while self.single_spaces and written.endswith(space):
            del written[-len(space):]
            del offsets[-len(space):]
        return bytes(written), np.array(offsets)


class PieceEncoder:
    """Encodes and decodes with a model given as bytes, the same as the library's own ``encode`` and ``decode``."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = spec.pieces
        if spec.trainer_spec.treat_whitespace_as_suffix or any(piece.type == _USER_DEFINED for piece in pieces):
            raise ValueError("models with white space as suffix or user-defined pieces are not supported")
        rules = spec.normalizer_spec
        self.normalise = Normaliser(CharacterMap(rules.precompiled_charsmap), rules.add_dummy_prefix,
                                    rules.remove_extra_whitespaces, rules.escape_whitespaces)
        self.sizes = np.array([1 if piece.type == _BYTE else len(piece.piece.encode()) for piece in pieces])
        # A piece that continues over the start of a word would make words depend on each other.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece.piece) for piece in pieces)
        self.words = re.compile(".+" if joined else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.unknown, self.end = self.library.unk_id(), self.library.eos_id()
        self.known: dict[str, list[int]] = {}

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with the end id, and the source offset at which each piece starts, closed by the length of the text.

        A byte piece stands for its own byte; pieces of inserted characters have empty spans.
        """
        written, offsets = self.normalise(text)
        words = self.words.findall(written.decode(errors="replace"))
        new = [word for word in set(words) if word not in self.known]
        if new:
            if len(self.known) > _CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            self.known.update(zip(new, self.segmenter.encode(new, num_threads=1), strict=True))
        ids = np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), dtype=np.int32)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = self._measured(words)
        starts = offsets[np.concatenate([[0], np.cumsum(sizes)])]
        return np.append(ids, np.int32(self.end)), np.append(starts, len(text))

    def _measured(self, words: list[str]) -> np.ndarray:
        """Bytes of each piece where some are unknown characters, whose length the vocabulary does not tell."""
        pieces = chain.from_iterable(self.segmenter.encode(word, out_type=str) for word in words)
        return np.array([1 if self.segmenter.is_byte(self.segmenter.piece_to_id(piece)) else len(piece.encode()) for piece in pieces])

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_documents(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``doc_id``, ``ids`` (with an end id), ``starts`` (the byte offset in
    the text at which each piece starts, then the text's length: piece ``k``
    spans ``starts[k]`` to ``starts[k + 1]``) and ``decoded``.  A NULL text counts
    as empty and gives the end id alone; other columns are not carried.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                ids, starts = zip(*(encoder.encode(text or b"") for text in part.column("text").cast("binary").to_pylist()), strict=True)
                limits = [np.concatenate([[0], np.cumsum([len(x) for x in column])]).astype(np.int32) for column in (ids, starts)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(limits[0], np.concatenate(ids)),
                    pa.ListArray.from_arrays(limits[1], np.concatenate(starts).astype(np.int64)),
                    pa.array([encoder.decode(x) for x in ids], pa.string()),
                ], ["doc_id", "ids", "starts", "decoded"])
        # The worker stays for other tasks, which need its memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, starts array<long>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids and digests of the ids and the decoded text of each encoded document."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A vocabulary file of ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_encodings(spark, tables_dir: str) -> DataFrame:
    """Digests of the encodings of all documents and of the texts decoded from them."""
    return encoding_digests(encode_documents(read_table(spark, tables_dir, "documents"), model_bytes()))
