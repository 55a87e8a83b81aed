"""Long passages that several documents share, by a sparse suffix array.

Only suffixes that begin at minimisers are kept: of every window of consecutive
word n-grams, the one with the smallest hash.  Equal passages have equal
minimisers, so each shared passage of ``least`` words holds a kept suffix that
shares its first words.  Suffixes whose first words occur once are dropped early.
The others are sorted by what follows and precedes, neighbours from different
documents are compared, and matches are extended to the right and to the left.
Copies of a passage may stand apart in that order, with texts between them that
share only its right part.  Windows for which that can be so are matched by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import named
from .intervals import joined
from .storage import written
from .words import NON_SPACE, Texts, Words, chunks, find_words, hash_windows, hash_words, mix, window_rows

#: Words of the n-grams that choose suffixes.
GRAM = 8


def minimisers(texts: Texts, words: Words, hashes: np.ndarray, window: int, gram: int = GRAM) -> np.ndarray:
    """Words at which an n-gram has the smallest hash of ``window`` consecutive ones in its text."""
    grams = hash_windows(hashes, gram)
    if len(grams) < window:
        return np.zeros(0, np.int64)
    # Hash above, position below: the least value tells where it is.
    least = grams >> np.uint64(28) << np.uint64(28) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = window - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return np.unique(least[window_rows(words, window + gram - 1)] & np.uint64((1 << 28) - 1)).astype(np.int64)


def _reach(grams: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest and most n-grams that may precede each minimiser in a window of which it is the minimiser."""
    ranks = np.concatenate([grams >> np.uint64(28), np.full(window, 1 << 36, np.uint64)])
    steps = np.arange(1, window)
    own = ranks[at][:, None]
    # Of equal n-grams the first one counts.
    lower = np.column_stack([(ranks[np.maximum(at[:, None] - steps, 0)] <= own) & (at[:, None] >= steps), np.ones(len(at), bool)])
    upper = np.column_stack([ranks[at[:, None] + steps] < own, np.ones(len(at), bool)])
    return window - 1 - upper.argmax(axis=1), lower.argmax(axis=1)


def shared_passages(docs: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``least`` words or more that also occur in another document.

    Returns one row per passage: key, ``first`` (its first word, from 0), ``end`` (the
    word after its last) and ``n_words``.  Words end at ASCII white space and ASCII
    letters count in lower case.  Overlapping passages of a document are joined.  Null
    and shorter texts have none.  Rows that repeat a key count as one document if
    their texts are equal, else as several.
    """
    window = least // 2
    sure = least - window + 1
    beside = least - sure
    docs = docs.select(named(key).alias("doc"), F.xxhash64(F.coalesce(named(text), F.lit(""))).alias("tag"), named(text).cast("string").alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, "text"):
                words = find_words(texts, NON_SPACE)
                hashes = hash_words(texts, words)
                at = minimisers(texts, words, hashes, window)
                begins = hash_windows(hashes, sure)
                owner = np.searchsorted(words.first, at, side="right") - 1
                inside = at + sure <= words.first[owner + 1]
                at, owner = at[inside], owner[inside]
                row = pa.array(owner)
                yield pa.RecordBatch.from_arrays([rows.column("doc").take(row), rows.column("tag").take(row), pa.array(at - words.first[owner], pa.int32()), pa.array(begins[at].view(np.int64))], names=["doc", "tag", "at", "begin"])

    kept = written(docs.mapInArrow(suffixes, f"doc {kind}, tag long, at int, begin long"), "suffixes")
    repeated = kept.groupBy("begin").agg(F.count("*").alias("n")).where("n > 1").select("begin")
    places = kept.join(repeated, "begin").groupBy("doc", "tag").agg(F.collect_set("at").alias("places"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, "text"):
                words = find_words(texts, NON_SPACE)
                hashes = hash_words(texts, words)
                places = rows.column("places")
                owner = np.repeat(np.arange(rows.num_rows), np.diff(places.offsets.to_numpy()))
                at = places.flatten().to_numpy() + words.first[owner]
                short = np.concatenate([np.zeros(beside, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(beside + sure, np.uint32)])
                reach = np.arange(beside)
                # Zero stands for what lies outside of the document.
                right = at[:, None] + sure + reach
                left = at[:, None] - 1 - reach
                after = np.where(right < words.first[owner + 1][:, None], short[np.minimum(right, len(hashes)) + beside], 0).astype(">u4")
                before = np.where(left >= words.first[owner][:, None], short[left + beside], 0).astype(">u4")
                begin = hash_windows(hashes, sure)[at].view(np.int64) if len(at) else np.zeros(0, np.int64)
                fewest, most = _reach(hash_windows(hashes, GRAM), at, window)
                row = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc").take(row), rows.column("tag").take(row), pa.array(at - words.first[owner], pa.int32()), pa.array(begin), _binary(after), _binary(before), pa.array(fewest, pa.int16()), pa.array(most, pa.int16())],
                    names=["doc", "tag", "at", "begin", "after", "before", "fewest", "most"],
                )

    suffix = f"doc {kind}, tag long, at int, begin long, after binary, before binary, fewest short, most short"
    same = docs["doc"].eqNullSafe(places["doc"]) & (docs["tag"] == places["tag"])
    found = docs.join(places, same).select(docs["doc"], docs["tag"], "text", "places")
    order = ["begin", "after", "before", "doc", "tag", "at"]
    ordered = found.mapInArrow(contexts, suffix).repartitionByRange(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Longest match of each suffix with its neighbours from other documents, and the windows they leave open."""
        rest, done, first = None, 0, True
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            if not rows.num_rows:
                continue
            runs = _runs(rows)
            rest = rows
            if runs[-1] > done:
                yield matches(rows, runs, done, int(runs[-1]), first, False)
                # The row before the last run stays as its neighbour.
                rest, done, first = rows.slice(runs[-1] - 1), 1, False
        if rest is not None:
            yield matches(rest, _runs(rest), done, rest.num_rows, first, True)

    def matches(rows: pa.Table, runs: np.ndarray, low: int, high: int, first: bool, last: bool) -> pa.RecordBatch:
        n = rows.num_rows
        begin = rows["begin"].to_numpy()
        after, before = (_matrix(rows[c], beside) for c in ("after", "before"))
        bounds = np.append(runs, n)
        row = np.arange(low, high)
        run = np.searchsorted(runs, row, side="right") - 1

        def common(other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Words shared to the left and to the right; a row of another task may share any to the right."""
            away = (other < 0) | (other >= n)
            other = np.clip(other, 0, n - 1)
            differ = begin[row] != begin[other]
            left, right = _common(before[row], before[other]), _common(after[row], after[other])
            return np.where(away | differ, -1, left), np.where(away, beside, np.where(differ, -1, right))

        others = [common(bounds[run] - 1), common(bounds[run + 1])]
        left, right = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for l, r in others:
            enough = (l >= 0) & (l + r >= beside)
            left, right = np.maximum(left, np.where(enough, l, 0)), np.maximum(right, np.where(enough, sure + r, 0))
        found = np.flatnonzero(right)

        # A window of ``least`` words with ``l`` of them before the suffix.  Its copies stand apart in this
        # order if others share only its right part; then each stretch of copies reports it at its ends.
        l = np.arange(beside + 1)
        r = beside - l

        def shares(pair: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
            return (pair[0][:, None] >= l) & (pair[1][:, None] >= r)

        known = shares(others[0]) | shares(others[1])
        beyond = np.maximum(others[0][1], others[1][1])[:, None] >= r
        ends = np.zeros_like(known)
        for pair in (common(row - 1), common(row + 1)):
            ends |= (pair[1][:, None] >= r) & (pair[0][:, None] < l)
        whole = shares(((before[row] != 0).sum(axis=1), (after[row] != 0).sum(axis=1)))
        fewest, most = (rows[c].to_numpy()[row][:, None] for c in ("fewest", "most"))
        # Each window is looked at once, from its own minimiser.
        at, lefts = np.nonzero(whole & (fewest <= l) & (l <= most) & np.where(known, ends, beyond))
        windows = _window_hashes(begin[row], before[row], after[row], at, lefts)

        place = rows["at"].to_numpy()[row]
        taken = pa.array(np.concatenate([row[found], row[at]]))
        starts = np.concatenate([(place - left)[found], place[at] - lefts])
        stops = np.concatenate([(place + right)[found], place[at] - lefts + least])
        window = np.concatenate([np.zeros(len(found), np.int64), windows])
        sure_of = np.concatenate([np.ones(len(found), bool), known[at, lefts]])
        return pa.RecordBatch.from_arrays(
            [*(rows[c].take(taken).combine_chunks() for c in ("doc", "tag")), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(window, mask=np.arange(len(window)) < len(found)), pa.array(sure_of)],
            names=["doc", "tag", "first", "end", "window", "known"],
        )

    compared = written(ordered.mapInArrow(compare, f"doc {kind}, tag long, first int, end int, window long, known boolean"), "matches")
    windows = compared.where("window is not null")
    owner = F.xxhash64("doc", "tag")
    again = windows.groupBy("window").agg(F.bool_or("known").alias("known"), F.min(owner).alias("low"), F.max(owner).alias("high")).where("known or low < high")
    apart = windows.where("not known").join(again.select("window"), "window", "left_semi")
    spans = compared.where("window is null").unionByName(apart)
    merged = spans.groupBy("doc", "tag").agg(joined(F.collect_set(F.struct("first", "end"))).alias("spans"))
    return merged.select(F.col("doc").alias(key), F.inline("spans")).withColumn("n_words", F.col("end") - F.col("first"))


def _window_hashes(begin: np.ndarray, before: np.ndarray, after: np.ndarray, rows: np.ndarray, lefts: np.ndarray) -> np.ndarray:
    """Hash of each window: ``lefts`` words before a row's suffix, its first words, and words after them up to the full length."""
    width = before.shape[1]
    factors = mix(np.arange(1, 2 * width + 1, dtype=np.uint64)) | np.uint64(1)
    sums = []
    for words, by in ((before, factors[:width]), (after, factors[width:])):
        total = np.zeros((len(words), width + 1), np.uint64)
        np.cumsum(words.astype(np.uint64) * by, axis=1, out=total[:, 1:])
        sums.append(total)
    beside = sums[0][rows, lefts] + mix(sums[1][rows, width - lefts] + lefts.astype(np.uint64))
    return mix(begin.view(np.uint64)[rows] + mix(beside)).view(np.int64)


def _binary(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * 4
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer((np.arange(len(matrix) + 1) * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(matrix))])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two contexts share before the first difference or the end of a document."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _runs(rows: pa.Table) -> np.ndarray:
    """Where suffixes of another document begin."""
    docs = rows["doc"].combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
    tags = rows["tag"].to_numpy()
    return np.append(0, np.flatnonzero((docs[1:] != docs[:-1]) | (tags[1:] != tags[:-1])) + 1)
