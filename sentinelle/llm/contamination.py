"""Benchmark passages in training documents.

Every run of ``n`` words of a benchmark item is an n-gram; an item with fewer
words is one n-gram by itself.  The n-grams form a hash set that every executor
gets; windows over the documents' words are looked up in it, and each hit is
verified word by word.  A benchmark of any size works: it is taken in blocks of
bounded size, one pass over the documents for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import add_columns, named
from .intervals import joined
from .storage import written
from .words import ALPHANUMERIC, LOWER, Texts, find_words, hash_windows, hash_words, texts_of

#: Bytes of benchmark text whose n-grams are sent to the executors at once.
BLOCK_BYTES = 4 << 20
_SLOTS = 1 << 22


class NGrams:
    """The n-grams of some benchmark items, by length and hash, with the items that contain them."""

    def __init__(self, items: Sequence[tuple[str | None, str]], n: int):
        self.ids = [i for i, _ in items]
        self.by_length: dict[int, dict[int, dict[bytes, set[int]]]] = defaultdict(lambda: defaultdict(dict))
        for number, (_, text) in enumerate(items):
            texts = texts_of(pa.array([text], pa.string()))
            words = find_words(texts, ALPHANUMERIC)
            size = min(n, len(words.starts))
            if size:
                for at, h in enumerate(hash_windows(hash_words(texts, words), size).tolist()):
                    self.by_length[size][h].setdefault(run(texts, words.starts, words.ends, at, size), set()).add(number)
        self.by_length = {size: dict(found) for size, found in self.by_length.items()}

    def maybe(self, size: int) -> np.ndarray:
        """Flags by the first bits of a hash: false where no n-gram of this length has them."""
        flags = np.zeros(_SLOTS, dtype=bool)
        flags[np.fromiter(self.by_length[size], np.uint64) >> np.uint64(42)] = True
        return flags


def run(texts: Texts, starts: np.ndarray, ends: np.ndarray, at: int, size: int) -> bytes:
    """``size`` words from word ``at`` on, in lower case, one space between them."""
    return b" ".join(LOWER[texts.data[a:b]].tobytes() for a, b in zip(starts[at : at + size], ends[at : at + size]))


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", keep: Sequence[str] | None = None, item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add what each document shares with the benchmark.

    ``n_words`` counts the document's words (longest runs of ASCII letters and digits
    and of characters beyond ASCII), ``passages`` lists the runs of words that lie in
    n-grams of the benchmark, as (first word, word after the last), and ``items`` the
    ids of the items those n-grams are from, sorted as strings, each once.  Null
    texts, on either side, have no words.  An item without an id is found but not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(named(item).cast("string").alias("id"), F.coalesce(named(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    added = [("n_words", "long"), ("passages", "array<struct<first:int,end:int>>"), ("items", "array<string>")]
    own = [name for name, _ in added]
    docs = docs.drop(*own)

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        sent = spark.sparkContext.broadcast(NGrams([tuple(r) for r in part.collect()], n))
        flags: dict[int, np.ndarray] = {}

        def compute(texts: Texts, sent=sent, flags=flags) -> list[pa.Array]:
            ngrams = sent.value
            words = find_words(texts, ALPHANUMERIC)
            h = hash_words(texts, words)
            rows = len(texts.offsets) - 1
            change = np.zeros(len(h) + 1, np.int32)
            items: list[set[str]] = [set() for _ in range(rows)]
            for size, known in ngrams.by_length.items():
                if size not in flags:
                    flags[size] = ngrams.maybe(size)
                windows = hash_windows(h, size)
                hits = np.flatnonzero(flags[size][windows >> np.uint64(42)])
                owner = np.searchsorted(words.first, hits, side="right") - 1
                for at, row, window in zip(hits.tolist(), owner.tolist(), windows[hits].tolist()):
                    if window in known and at + size <= words.first[row + 1]:
                        found = known[window].get(run(texts, words.starts, words.ends, at, size))
                        if found:
                            change[at] += 1
                            change[at + size] -= 1
                            items[row].update(ngrams.ids[i] for i in found if ngrams.ids[i] is not None)
            hit = np.cumsum(change[:-1]) > 0
            begins, ends = hit.copy(), hit.copy()
            begins[1:] &= ~hit[:-1]
            ends[:-1] &= ~hit[1:]
            # A passage ends with its document.
            for edge in words.first[1:-1]:
                if 0 < edge < len(hit) and hit[edge - 1] and hit[edge]:
                    begins[edge] = ends[edge - 1] = True
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            cuts = np.searchsorted(begins, words.first)
            base = np.repeat(words.first[:-1], np.diff(cuts))
            passages = pa.StructArray.from_arrays([pa.array(begins - base, pa.int32()), pa.array(ends - base, pa.int32())], ["first", "end"])
            return [
                pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), passages),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ]

        if blocks == 1:
            return add_columns(docs, compute, added, text, keep)
        # Later passes read the documents with what earlier ones have found.
        found = add_columns(docs.withColumnsRenamed({c: f"{c}_before" for c in own}) if block else docs, compute, added, text)
        if block:
            found = found.withColumns({
                "passages": joined(F.concat("passages", "passages_before")),
                "items": F.array_sort(F.array_union("items", "items_before")),
            }).drop(*(f"{c}_before" for c in own))
        docs = written(found, "contamination")
    return docs.select(*(named(c) for c in (docs.columns if keep is None else [*keep, *own])))


def hit_words(passages: str = "passages"):
    """How many words the passages hold."""
    return F.aggregate(passages, F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that share no n-gram with the benchmark, with their own columns."""
    columns = docs.columns
    marked = docs.select(*(named(c).alias(f"_{i}") for i, c in enumerate(columns)))
    found = find_passages(marked, benchmark, n, f"_{columns.index(text)}", item=item, item_text=item_text)
    return found.where(F.size("passages") == 0).select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(columns)))


def cut_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with each shared passage cut out, from its first word to its last; the rest of the text stays as it is."""
    columns = docs.columns
    whole = f"_{columns.index(text)}"
    marked = docs.select(*(named(c).alias(f"_{i}") for i, c in enumerate(columns)))
    found = find_passages(marked, benchmark, n, whole, item=item, item_text=item_text)

    def cut(batches):
        for batch in batches:
            kept = []
            for value, passages in zip(batch.column(whole).to_pylist(), batch.column("passages").to_pylist()):
                if passages:
                    data = texts_of(pa.array([value], pa.string()))
                    words = find_words(data, ALPHANUMERIC)
                    edges = [0, *(int(x) for p in passages for x in (words.starts[p["first"]], words.ends[p["end"] - 1])), len(data.data)]
                    value = b"".join(data.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
                kept.append(value)
            yield batch.set_column(batch.schema.get_field_index(whole), whole, pa.array(kept, pa.string()))

    return found.mapInArrow(cut, found.schema).select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(columns)))
