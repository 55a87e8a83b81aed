"""Lines that many documents share, such as navigation and licence lines, found and removed.

The lines of all documents are counted by hash.  Those found in enough documents
are put into shards, each a minimal perfect hash: a line's place in it points into
a compact array of fingerprints, which tells known lines from others, and one of
counts.  Documents look their lines up in these arrays, so lines are never joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import named, schema_of
from .storage import new_folder, written
from .token_files import open_folder
from .words import chunks, mix

#: Lines that a shard holds, about; it takes some 12 MB.
SHARD_LINES = 1 << 20
#: Shards that a worker keeps at hand.
KEPT_SHARDS = 16
#: Text whose lines are looked up together, shard after shard.
LOOKUP_BYTES = 64 << 20
_EMPTY = np.zeros((0, 2), np.uint64)


def keys_of(text: bytes) -> list[bytes]:
    """Each line without the ASCII white space around it, ASCII letters in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def hashes_of(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes, as rows of two numbers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2) if keys else _EMPTY


class Shard(NamedTuple):
    """A minimal perfect hash of lines, and what is known of them in its order.

    Each level has a bit for every place that exactly one of its lines falls on; the
    other lines go on to the next level.  A line's number is that of the bits before its own.
    """

    levels: np.ndarray
    bits: np.ndarray
    before: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build(hashes: np.ndarray, counts: np.ndarray) -> Shard:
        left, found, order, levels = np.arange(len(hashes)), [], [], [0]
        while len(left):
            size = -(-len(left) * 3 // 128) * 64
            at = _place(hashes[left], len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            placed = alone[at]
            order.append(left[placed][np.argsort(at[placed])])
            found.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(levels[-1] + size)
            left = left[~placed]
        bits = np.concatenate([*found, np.zeros(0, np.uint64)])
        rows = np.concatenate([*order, np.zeros(0, np.int64)])
        before = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(bits)
        return Shard(np.array(levels), bits, before, hashes[rows, 0], counts[rows].astype(np.min_scalar_type(int(counts.max(initial=0)))))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each line, 0 for lines that are not here."""
        counts, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for level, (low, high) in enumerate(zip(self.levels[:-1], self.levels[1:]), 1):
            at = low + _place(hashes[left], level, high - low)
            word, bit = self.bits[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            here = (word & bit) != 0
            number = self.before[at[here] >> 6] + np.bitwise_count(word[here] & (bit[here] - np.uint64(1)))
            same = self.fingerprints[number] == hashes[left[here], 0]
            counts[left[here][same]] = self.counts[number[same]]
            left = left[~here]
        return counts


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes[:, 0] + hashes[:, 1] * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)


@lru_cache(KEPT_SHARDS)
def _shard(folder: str, number: int) -> Shard | None:
    files, path = open_folder(folder)
    path = f"{path}/shard={number}"
    if files.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    return Shard(*pickle.loads(pq.read_table(path, filesystem=files, columns=["lines"])["lines"][0].as_py()))


class LineIndex(NamedTuple):
    """Lines with the number of documents that have them, in shards under a shared folder."""

    folder: str
    shards: int

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents each line is found, 0 for lines that are not in the index."""
        counts = np.zeros(len(hashes), np.int64)
        shard = (hashes[:, 0] & np.uint64(self.shards - 1)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for number in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[number] : bounds[number + 1]]
            if lines := _shard(self.folder, int(number)):
                counts[rows] = lines.look_up(hashes[rows])
        return counts


def index_lines(docs: DataFrame, least_docs: int, least_chars: int = 1, text: str = "text") -> LineIndex:
    """Index the lines of ``least_chars`` characters or more that ``least_docs`` documents or more have.

    Lines are compared as ``keys_of`` gives them.  A row is a document, whatever its key.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch, "text"):
                keys = (set(keys_of(texts.text(i))) for i in range(len(texts.offsets) - 1))
                found = hashes_of([k for some in keys for k in some if len(k.decode(errors="replace")) >= least_chars]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    counted = docs.select(named(text).cast("string").alias("text")).mapInArrow(lines, "a long, b long").groupBy("a", "b").count()
    common = written(counted.where(F.col("count") >= least_docs), "common-lines")
    shards = 1 << max(0, (common.count() - 1) // SHARD_LINES).bit_length()

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard.build(rows[["a", "b"]].to_numpy().view(np.uint64), rows["count"].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "lines": [pickle.dumps(tuple(shard))]})

    folder = new_folder(docs.sparkSession, "line-index")
    dealt = common.withColumn("shard", F.col("a").bitwiseAND(F.lit(shards - 1)).cast("int"))
    dealt.groupBy("shard").applyInPandas(build, "shard int, lines binary").write.partitionBy("shard").parquet(folder)
    return LineIndex(folder, shards)


def drop_common_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, text: str = "text") -> DataFrame:
    """The documents without the lines that ``least_docs`` of them or more have; the other lines stay as they are.

    Adds ``n_lines``, the lines there were, and ``n_dropped``; columns of these names
    are replaced.  A text without line feeds is one line, however long.  Empty texts
    have one empty line, and null texts too, but stay null.
    """
    index = index_lines(docs, least_docs, least_chars, text)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, text, LOOKUP_BYTES):
                whole = [texts.text(i) for i in range(rows.num_rows)]
                keys = [keys_of(x) for x in whole]
                common = index.look_up(hashes_of([k for some in keys for k in some])) >= least_docs
                sizes = np.fromiter(map(len, keys), np.int64, len(keys))
                ends = np.cumsum(sizes)
                dropped = np.diff(np.append(0, np.cumsum(common))[np.append(0, ends)])
                for i in np.flatnonzero(dropped):
                    gone = common[ends[i] - sizes[i] : ends[i]]
                    whole[i] = b"\n".join(line for line, out in zip(whole[i].split(b"\n"), gone) if not out)
                kept = pa.array(whole, pa.large_binary(), mask=rows.column(text).is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [*(kept.cast(pa.binary()).view(pa.string()) if c == text else rows.column(c) for c in names), pa.array(sizes), pa.array(dropped)],
                    names=[*names, "n_lines", "n_dropped"])

    whole = docs.select(*(named(c).cast("string").alias(c) if c == text else named(c) for c in names))
    return whole.mapInArrow(drop, schema_of(whole, names, [("n_lines", "long"), ("n_dropped", "long")]))
