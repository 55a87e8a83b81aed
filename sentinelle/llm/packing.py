"""Packing tokenized documents into training sequences of a fixed size.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are packed by vector best fit: longest first, each goes to the open sequence
that it leaves with the smallest weighted norm of free tokens, free document
places and free attention cost, among those where it fits in all three.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import free_name, named, schema_of
from .storage import written
from .tokenize import encoder
from .words import chunks

#: Pieces that one task packs together.
GROUP_PIECES = 50_000


class Limits(NamedTuple):
    """What one sequence can hold.

    ``attention`` bounds the sum of squared piece lengths, the cost of attention
    within documents; ``weights`` are those of tokens, documents and attention in
    the norm.  A limit of None never binds.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text plus ``end_id`` and cut it into pieces of ``size`` tokens; the last may be shorter.

    Returns key, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null text is
    empty and gives one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for rows, texts in chunks(batch, "text"):
                found = encode.encode(texts)
                ids = np.insert(found.ids, found.first[1:], end_id).astype("<u4")
                first = found.first + np.arange(rows.num_rows + 1)
                pieces = -(-np.diff(first) // size)
                row = np.repeat(np.arange(rows.num_rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                offsets = np.append(first[row] + piece * size, first[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * size), pa.array(np.diff(offsets)), pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)])],
                    names=[key, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.  Pieces of one length are placed together, one to a sequence at a time."""
    size = np.array([limits.tokens, limits.documents or limits.tokens, limits.attention or limits.tokens**2], dtype=np.float64)
    free = np.zeros((len(lengths), 3))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    bounds = np.append(np.flatnonzero(np.diff(lengths[order], prepend=-1)), len(order))
    open_, n = np.zeros(0, np.int64), 0
    shortest = lengths.min() if len(lengths) else 0

    def place(pieces: np.ndarray, into: np.ndarray, need: np.ndarray) -> None:
        sequence[pieces], offset[pieces] = into, limits.tokens - free[into, 0]
        free[into] -= need

    for low, high in zip(bounds[:-1], bounds[1:]):
        pieces = order[low:high]
        length = float(lengths[pieces[0]])
        need = np.array([length, 1.0, length**2])
        if (need > size).any():
            raise ValueError(f"a piece of {length:.0f} tokens fits in no sequence")
        while len(pieces):
            fits = open_[(free[open_] >= need).all(axis=1)]
            if not len(fits):
                break
            left = ((free[fits] - need) / size) ** 2 @ np.array(limits.weights)
            into = fits[np.argsort(left, kind="stable")[: len(pieces)]]
            place(pieces[: len(into)], into, need)
            pieces = pieces[len(into) :]
        each = int((size // need).min())
        new = np.arange(n, n + -(-len(pieces) // each))
        free[new] = size
        for at in range(0, len(pieces), max(1, len(new))):
            some = pieces[at : at + len(new)]
            place(some, new[: len(some)], need)
        n += len(new)
        open_ = np.concatenate([open_, new])
        open_ = open_[free[open_, 0] >= shortest]
    return sequence, offset


def pack(pieces: DataFrame, limits: Limits = Limits(), length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0) to every piece.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed
    by one task.  The emptiest sequence of each group is opened again, and their
    pieces are packed together in the same way, until one group holds them all.
    Null lengths count as 0.  Columns of the two names are replaced.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    group, again = free_name(pieces, "_group"), free_name(pieces, "_again")
    schema = f"{schema_of(pieces, pieces.columns)}, sequence_id long, offset long, `{again}` boolean"
    done: list[DataFrame] = []
    while True:
        groups = max(1, -(-pieces.count() // group_pieces))
        level = len(done) << 58

        def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows[length].fillna(0).to_numpy(np.int64)
            sequence, offset = best_fit(lengths, limits)
            emptiest = np.bincount(sequence, lengths).argmin()
            return rows.drop(columns=group).assign(sequence_id=level + (key[0] << 24) + sequence, offset=offset, **{again: (sequence == emptiest) & (groups > 1)})

        dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*map(named, pieces.columns)), F.lit(groups)))
        packed = dealt.groupBy(group).applyInPandas(pack_group, schema)
        if groups == 1:
            return reduce(DataFrame.union, [*done, packed.drop(again)])
        packed = written(packed, "packed-pieces")
        done.append(packed.where(~named(again)).drop(again))
        pieces = packed.where(named(again)).drop("sequence_id", "offset", again)
