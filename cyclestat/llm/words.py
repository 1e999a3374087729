"""Words of whole texts as 64-bit codes, computed a block at a time with numpy.

A word is a run of bytes other than the six ASCII white-space characters, so
words of UTF-8 texts can be found and hashed without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BLOCK = 1 << 20


def _breaks(codes: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


#: Bytes that end a word: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = _breaks([9, 10, 11, 12, 13, 32])
NOT_LETTERS_OR_DIGITS = _breaks(code for code in range(128) if not chr(code).isalnum())


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes (a bijection: distinct codes stay distinct)."""
    codes = codes.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        codes ^= codes >> np.uint64(shift)
        codes *= np.uint64(factor)
    return codes ^ (codes >> np.uint64(31))


def multipliers(count: int, seed: int, first: int = 0) -> np.ndarray:
    """``count`` fixed odd 64-bit numbers that differ with the seed, from number ``first`` on."""
    steps = np.arange(first + 1, first + count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_bytes(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow text column; a NULL text is empty."""
    return [value or b"" for value in column.cast("binary").to_pylist()]


def portions(texts: list[bytes], size: int = 4 << 20) -> Iterator[slice]:
    """Consecutive slices of a list that each hold about ``size`` bytes, or one longer text."""
    start = total = 0
    for number, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(start, number + 1)
            start, total = number + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def word_codes(texts: list[bytes], tail: int = 0, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words of ``texts`` in order, the number of words of each text, and word endings.

    The third array holds a small code of each word's last ``tail`` bytes (all
    zero when ``tail`` is 0).  Codes are equal for equal words and differ for
    different ones but for chance in 2**56.  Texts are read a megabyte at a
    time, so that a word of any length takes no more memory than others.
    """
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    factors = multipliers(min(_BLOCK, len(buffer)), seed=1)
    sums, starts, ends = [], [], []
    left_open, begun = np.zeros(0, dtype=np.uint64), -1
    for low in range(0, len(buffer), _BLOCK):
        block = buffer[low:low + _BLOCK]
        solid = ~breaks[block]
        change = np.flatnonzero(np.diff(solid, prepend=False, append=False))
        start, end = change[::2], change[1::2]
        lengths = end - start
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        factor = factors[place]
        if begun >= 0 and solid[0]:
            factor[:lengths[0]] = multipliers(int(lengths[0]), seed=1, first=low - begun)
        terms = (block[solid].astype(np.uint64) + np.uint64(1)) * factor
        total = np.add.reduceat(terms, first) if len(first) else terms
        start, end = start + low, end + low
        if begun >= 0:
            if solid[0]:
                total[:1] += left_open
                start[0] = begun
            else:
                total, start, end = (np.append(x, y) for x, y in ((left_open, total), (begun, start), (low, end)))
        begun = int(start[-1]) if solid[-1] else -1
        left_open = total[-1:].copy()
        closed = len(total) - int(solid[-1])
        sums.append(total[:closed])
        starts.append(start[:closed])
        ends.append(end[:closed])
    codes, starts, ends = mix(np.concatenate(sums)), np.concatenate(starts), np.concatenate(ends)
    endings = np.zeros(len(codes), dtype=np.int64)
    for back in range(1, tail + 1):
        endings = endings * 257 + np.where(ends - starts >= back, buffer[np.maximum(ends - back, 0)].astype(np.int64) + 1, 0)
    limits = np.cumsum([len(text) + 1 for text in texts])
    return codes, np.diff(np.searchsorted(starts, limits), prepend=0), endings


def window_codes(codes: np.ndarray, width: int, seed: int, at: np.ndarray) -> np.ndarray:
    """One code for each run of ``width`` consecutive words that starts at one of ``at``."""
    total = np.zeros(len(at), dtype=np.uint64)
    for step, factor in enumerate(multipliers(width, seed)):
        total += codes[at + step] * factor
    return mix(total)
