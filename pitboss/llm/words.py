"""Word boundaries, word hashes and shingles of whole text columns, vectorised.

A word is a maximal run of bytes other than space and 0x09-0x0D. The letters
A-Z hash like a-z. Texts are processed in chunks that fit a processor's cache, so the
memory needed does not grow with the number of documents in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5
SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """`n` odd 64-bit constants that depend only on `seed`."""
    start = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(start + np.uint64(seed)) | np.uint64(1)


IS_SPACE = np.isin(np.arange(256), SPACES)
BYTE_VALUES = constants(256, seed=1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[IS_SPACE] = 0
POSITION_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of `base`, from 1, modulo 2**64."""
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found)


@dataclass
class Words:
    """The words of some consecutive texts.

    row: index of the first text in its column. first: for each text the index
    of its first word, then the total. starts, ends: byte range of each word,
    counted from the start of `data`. offsets: byte range of each text.
    """

    row: int
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES,
                max_rows: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets, bytes) of consecutive texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        stop = min(stop, row + max_rows)
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def split_words(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, breaks: np.ndarray = IS_SPACE,
                max_rows: int = 1 << 20) -> Iterator[Words]:
    """The words of whole texts. `breaks` tells for each byte value whether it parts words."""
    for row, offsets, data in text_chunks(texts, chunk_bytes, max_rows):
        word_byte = ~breaks[data]
        after_break = np.ones(len(data) + 1, bool)
        after_break[1:-1] = ~word_byte[:-1]
        after_break[offsets] = True
        starts = np.flatnonzero(word_byte & after_break[:-1])
        after_break[:-1] |= ~word_byte
        ends = np.flatnonzero(word_byte & after_break[1:]) + 1
        if len(starts):
            # A word's bytes are weighted by their place in the chunk, and then the weight of the word's own place is taken out.
            size = max(len(data), chunk_bytes)
            values = BYTE_VALUES[data] * powers(POSITION_BASE, size + 1)[1:len(data) + 1]
            if breaks is not IS_SPACE:
                values *= word_byte
            hashes = mix(np.add.reduceat(values, starts) * powers(pow(POSITION_BASE, -1, 1 << 64), size)[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(row, np.searchsorted(starts, offsets), hashes, starts, ends, offsets, data)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's `width`-word windows in order, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts()
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
    stop = np.repeat(words.first[1:], sizes)
    hashes = np.append(words.hashes, np.zeros(width - 1, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(constants(width, seed=2)):
        term = hashes[at + j] * factor
        term[at + j >= stop] = 0
        total += term
    return mix(total), first


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
