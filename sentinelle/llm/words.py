"""Words and word n-gram hashes of many texts at once, on Arrow string buffers.

Texts are read as their UTF-8 bytes.  A word is a longest run of word bytes
inside one text; hashes are polynomial over the bytes (then over the words),
taken from running sums, so every word and n-gram costs a few array steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

#: ASCII letters in lower case, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true inside the given closed byte ranges."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Everything but the ASCII white space.
NON_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers 0 to ``n - 1`` of the hash base (row 0) and of its inverse (row 1)."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, CHUNK_BYTES + 4096)
        steps = np.full((2, size), 1, dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0, : len(values)], out=sums[1:])
    return sums


class Texts(NamedTuple):
    """Some rows' texts: their bytes and each text's first byte (and the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


class Words(NamedTuple):
    """First and end byte of every word, and each text's first word (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    texts = texts_of(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(texts.offsets, texts.offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        low, high = texts.offsets[at], texts.offsets[end]
        yield batch.slice(at, end - at), Texts(texts.data[low:high], texts.offsets[at : end + 1] - low)
        at = end


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Longest runs of ``word_bytes`` inside each text."""
    inside = word_bytes[texts.data]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    last = texts.offsets[1:][texts.offsets[1:] > 0] - 1
    finishes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span."""
    sums = _sums(data.astype(np.uint64) + np.uint64(1))
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1, starts])


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """64-bit hash of every word, ASCII letters read in lower case."""
    return hash_spans(LOWER[texts.data], words.starts, words.ends)


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; runs may cross from one text to the next."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    sums = _sums(hashes)
    count = len(hashes) - n + 1
    return mix((sums[n:] - sums[:count]) * powers(len(sums))[1, :count])


def window_rows(words: Words, n: int) -> np.ndarray:
    """For every run of ``n`` consecutive words, whether it lies inside one text."""
    count = max(0, int(words.first[-1]) - n + 1)
    return np.arange(n, n + count) <= np.repeat(words.first[1:], np.diff(words.first))[:count]
