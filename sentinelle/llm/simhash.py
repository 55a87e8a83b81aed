"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: bit ``i`` of 64 fingerprints is one machine
word, so a few word operations update 64 distances at once in carry-save
counters, and a block is abandoned as soon as all its distances exceed the
radius.  Candidates come from blocks of bits: if two fingerprints differ in at
most ``r`` of 64 bits and the bits are cut into ``m > r`` blocks, they agree in
``m - r`` whole blocks, so comparing those that share such blocks finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import add_columns, free_name, named
from .components import connected_components
from .storage import written
from .words import Texts

#: Fingerprints that one comparison takes at most, about; larger groups are cut into chunks, compared two by two.
CHUNK = 1024
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all runs of ``shingle`` words, repeats included.

    ASCII letters count in lower case and words end at ASCII white space.  A text of
    fewer words is hashed as a whole; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of at most 255 bits fit in a byte, which makes them fast.
    ones = sum(bits[i : i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long; null texts have no words."""

    def compute(texts: Texts) -> list[pa.Array]:
        found = np.fromiter((fingerprint(texts.text(i), shingle) for i in range(len(texts.offsets) - 1)), np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_columns(docs, compute, [("fingerprint", "long")], text, keep)


def within_radius(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints lie within ``radius`` bits of each other, as rows of bits packed into words.

    Row ``i`` has bit ``j`` set if fingerprints ``i`` and ``j`` differ in few enough bits.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    own = np.where(bits[:n].T, _ALL, np.uint64(0))
    result = np.zeros((n, width), np.uint64)
    rows = np.arange(n)
    # Counters begin so that one more than the radius carries out of the last bit.
    places = radius.bit_length()
    start = (1 << places) - (radius + 1)
    counter = [np.full((n, width), _ALL if start >> k & 1 else 0, np.uint64) for k in range(places)]
    beyond = np.zeros((n, width), np.uint64)
    beyond[:, -1] = _ALL << np.uint64(n % 64) if n % 64 else np.uint64(0)
    for p in range(64):
        carry = planes[p] ^ own[p][rows, None]
        for k in range(places):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        beyond |= carry
        if p % 8 == 7 and p >= 15:
            # A row's own bit always stays, so a row is done when nothing else is left in it.
            left = np.bitwise_count(~beyond).sum(axis=1) > 1
            if not left.any():
                return result
            if left.mean() < 0.7:
                rows, beyond = rows[left], beyond[left]
                counter = [c[left] for c in counter]
    result[rows] = ~beyond
    return result


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within the radius do, fewer than there are fingerprints."""
    near = within_radius(prints, radius)
    waiting = near.any(axis=1)
    for first in np.flatnonzero(waiting):
        if not waiting[first]:
            continue
        waiting[first] = False
        frontier = np.array([first])
        while len(frontier):
            reached = np.bitwise_or.reduce(near[frontier], axis=0)
            members = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(prints)])
            frontier = members[waiting[members]]
            waiting[frontier] = False
            yield from ((int(first), int(x)) for x in frontier)


def shared_blocks(count: int, radius: int) -> list[int]:
    """Masks of the bits that candidates must share; together they find every pair within the radius.

    More and larger sets of blocks are taken for more fingerprints, so that the
    candidates of each one do not grow with the corpus.
    """
    for blocks in range(radius + 1, 65):
        cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
        parts = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
        if 64 * (blocks - radius) // blocks >= np.log2(max(1, count) / 2048) or blocks >= radius + 6:
            break
    return [sum(some) for some in combinations(parts, blocks - radius)]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``), enough to join all within the radius."""
    masks = shared_blocks(prints.count(), radius)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(signed)]
    candidates = prints.select("fingerprint", F.explode(F.array(*keys)).alias("block")).select("fingerprint", "block.*")
    sizes = candidates.groupBy("mask", "bits").agg(F.count("*").alias("size")).where("size > 1")
    parted = candidates.join(sizes, ["mask", "bits"]).withColumn("parts", F.ceil(F.col("size") / CHUNK).cast("int"))
    # A large group is cut into parts, and every two parts meet once.
    parted = parted.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parted = parted.select("mask", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
    group = ["mask", "bits", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for prints in _groups(batches, group):
            if len(prints) > 1:
                found += [(int(prints[a]), int(prints[b])) for a, b in spanning_links(prints, radius)]
            if len(found) > 50_000:
                yield _link_batch(found)
                found = []
        yield _link_batch(found)

    return parted.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[np.ndarray]:
    """The fingerprints of each group in a sorted stream."""
    rest, last = np.zeros((len(group) + 1, 0), np.int64), None
    for batch in batches:
        rows = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in [*group, "fingerprint"]])
        rows = np.concatenate([rest, rows], axis=1)
        cuts = np.flatnonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)) + 1
        begin = 0
        for cut in cuts:
            yield rows[-1, begin:cut]
            begin = cut
        rest = rows[:, begin:]
    if rest.shape[1]:
        yield rest[-1]


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links, the document's own
    included.  Texts without words are linked like any others.  Rows with a null key
    take part in linking, and smallest keys leave them out.
    """
    marked = written(fingerprints(docs, shingle, text, keep=[key]), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min(named(key)).alias("least")), "distinct-fingerprints")
    joined = connected_components(links(distinct.select("fingerprint"), radius))
    grouped = joined.join(distinct, joined["node"] == distinct["fingerprint"]).select("fingerprint", "root", "least")
    roots = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    # Only fingerprints with a neighbour are in a component; the others stand for themselves.
    final = distinct.join(grouped.join(roots, "root").select("fingerprint", "component_id"), "fingerprint", "left")
    final = final.select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return marked.join(final, "fingerprint").select(named(key), "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component, the one row with the smallest key stays.

    Rows are told apart even if their keys are not: of several with the smallest key
    one stays, null keys come after all others, and a row is never dropped because
    another text has the same key.
    """
    # The numbers are written with the rows, as they could differ when computed again.
    number = free_name(docs, "_numbered_row")
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(named(key).isNull().alias("missing"), named(key).alias("key"), named(number).alias("row"))
    groups = near_duplicates(rows.select(rank.alias("_rank"), named(text)), shingle, radius, "_rank", text)
    dropped = groups.where("_rank.row != component_id.row").select(F.col("_rank.row").alias(number))
    return rows.join(dropped, number, "left_anti").select(*map(named, docs.columns))
