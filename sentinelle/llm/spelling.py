"""Spelling variants: rare words that differ by one character from a much more frequent one.

Words that differ by one character share their first or their last half.  Words
with an equal half meet in one task, which indexes them as one text, each between
two delimiters, by its sorted suffixes (an FM-index).  A search follows the index
from a word's end: it matches the shared half exactly and goes on across the other
half with one error, as intervals of suffix ranks.  A second index over the words
read backwards does the same from their beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import named
from .storage import written
from .words import chunks

#: Latin letters, the signs for times and division included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that one index holds, about.
INDEX_WORDS = 40_000
#: Words that ask an index at the same time.
ASKED_WORDS = 5_000
#: Text whose words are counted together before they are sent on.
COUNTED_BYTES = 8 << 20


def count_words(docs: DataFrame, least_length: int = 6, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in all texts, ASCII letters in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch, "text", COUNTED_BYTES):
                # Texts are read together, with something that is no letter between them.
                whole = "\n".join(texts.text(i).lower().decode(errors="replace") for i in range(len(texts.offsets) - 1))
                found = {w: n for w, n in Counter(LETTERS.findall(whole)).items() if len(w) >= least_length}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return docs.select(named(text).cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """An FM-index over distinct words."""

    def __init__(self, words: list[str]):
        order = sorted(range(len(words)), key=words.__getitem__)
        self.order = np.array(order, np.int64)
        points = np.frombuffer(("\0" + "\0".join(words[i] for i in order) + "\0").encode("utf-32-le"), "<u4")
        self.alphabet, codes = np.unique(points, return_inverse=True)
        self.size = len(codes)
        before = codes[self._suffixes(codes) - 1]
        # Places in the sorted text, by the character before them: a character's ranks follow one another.
        self.places = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.before = before

    @staticmethod
    def _suffixes(codes: np.ndarray) -> np.ndarray:
        """Sort all suffixes by doubling the length that is compared."""
        rank, step, n = codes.astype(np.int64), 1, len(codes)
        while True:
            both = rank * (n + 1)
            both[:-step] += rank[step:] + 1
            order = np.argsort(both, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.append(0, np.cumsum(np.diff(both[order]) != 0))
            if rank[order[-1]] == n - 1:
                return order
            step *= 2

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that have ``code`` in front of one of the interval."""
        return (np.searchsorted(self.places, code * (self.size + 1) + edge) for edge in (low, high))

    def in_front(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval with each letter that may stand before its suffixes: those that do, or all if there are fewer."""
        small = high - low < len(self.alphabet)
        sizes = np.where(small, high - low, len(self.alphabet))
        row = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        code = np.where(small[row], self.before[np.where(small[row], low[row] + at, 0)], at)
        both = np.unique(row * len(self.alphabet) + code)
        row, code = np.divmod(both, len(self.alphabet))
        return row[code > 0], code[code > 0]

    def one_error(self, words: list[str], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number of an indexed word) that share the last ``shared`` characters and differ by one before them."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        codes = np.searchsorted(self.alphabet, points)
        # A character that no indexed word has gets a code that nothing stands behind.
        codes[self.alphabet[np.minimum(codes, len(self.alphabet) - 1)] != points] = len(self.alphabet)
        first = np.cumsum(lengths) - lengths
        query, left = np.arange(len(words)), lengths.copy()
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.order) + 1)
        found: list[tuple[np.ndarray, ...]] = []
        changed = [np.zeros(0, np.int64)] * 4
        while len(query) or len(changed[0]):
            # One error: the character in front is left out, has another before it, or is replaced.
            free = left <= lengths[query] - shared[query]
            q, i, a, b = query[free], left[free], low[free], high[free]
            row, code = self.in_front(a, b)
            more = self.extend(code, a[row], b[row])
            added = (q[row], i[row], *more)
            other = (i[row] > 0) & (codes[np.minimum(first[q[row]] + i[row], len(codes)) - 1] != code)
            replaced = (q[row][other], i[row][other] - 1, *(x[other] for x in added[2:]))
            omitted = tuple(x[i > 0] for x in (q, i - 1, a, b))
            changed = [np.concatenate(x) for x in zip(changed, added, replaced, omitted)]
            # Those that have no characters left must be whole words.
            done = changed[1] == 0
            ends = self.extend(np.zeros(done.sum(), np.int64), changed[2][done], changed[3][done])
            found.append((changed[0][done], *ends))
            changed = self._onward(codes, first, *(x[~done] for x in changed))
            query, left, low, high = self._onward(codes, first, *(x[left > 0] for x in (query, left, low, high)))
        query, low, high = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        # The first delimiter of the sorted text is the last one; the others stand before a word each.
        whole = high > low
        pairs = np.unique(np.stack([query[whole], self.order[low[whole] - 1]], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def _onward(self, codes: np.ndarray, first: np.ndarray, query: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """Match the next character of each word."""
        low, high = self.extend(codes[first[query] + left - 1], low, high)
        return [x[high > low] for x in (query, left - 1, low, high)]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for each two words that differ by one added, missing or other character.

    ``words`` has distinct ``word`` and their ``n``; every pair comes in both directions.
    """

    def halves(backwards: bool):
        # A word looks for others by its own half; they are found by the halves that words one shorter or longer have.
        spelled = F.reverse("word") if backwards else F.col("word")
        size = F.length("word")
        half = [(F.floor(n / 2) if backwards else F.ceil(n / 2)).cast("int") for n in (size - 1, size, size + 1)]
        each = F.explode(F.array_distinct(F.array(*half)))
        rows = words.select(F.lit(backwards).alias("backwards"), spelled.alias("spelled"), "n", half[1].alias("own"), each.alias("shared"))
        return rows.select("backwards", "spelled", "n", (F.col("own") == F.col("shared")).alias("asks"), "shared", F.right("spelled", "shared").alias("half"))

    rows = written(halves(False).union(halves(True)), "word-halves")
    buckets = max(1, rows.count() // INDEX_WORDS)
    # A half with very many words is cut into parts, each an index that all of its words ask.
    common = rows.groupBy("backwards", "half").count().where(F.col("count") > INDEX_WORDS).select("backwards", "half", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts"))
    rows = rows.join(common, ["backwards", "half"], "left").fillna(1, "parts")
    own = F.pmod(F.xxhash64("spelled"), "parts").cast("int")
    rows = rows.withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
    rows = rows.withColumn("here", F.col("part") == own).withColumn("bucket", F.pmod(F.xxhash64("half", "part"), F.lit(buckets)))

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["here"]].drop_duplicates("spelled")
        asking = rows[rows["asks"]]
        names, spelled, count = known["spelled"].tolist(), asking["spelled"].tolist(), known["n"].to_numpy()
        index, shared, found = WordIndex(names), asking["shared"].to_numpy(np.int64), [np.zeros((2, 0), np.int64)]
        for low in range(0, len(spelled), ASKED_WORDS):
            found.append(np.stack(index.one_error(spelled[low : low + ASKED_WORDS], shared[low : low + ASKED_WORDS])) + [[low], [0]])
        a, b = np.concatenate(found, axis=1)
        if key[0]:
            names, spelled = ([w[::-1] for w in some] for some in (names, spelled))
        pairs = pd.DataFrame({"word": [spelled[i] for i in a], "n": asking["n"].to_numpy()[a], "near": [names[i] for i in b], "near_n": count[b]})
        # Pairs that share both halves are found both ways; the search from the end keeps them.
        return pairs[[not (key[0] and v.endswith(w[len(w) // 2 :])) for w, v in zip(pairs["word"], pairs["near"])]]

    return rows.groupBy("backwards", "bucket").applyInPandas(search, "word string, n long, near string, near_n long")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """Each word with the more frequent word that it is a variant of.

    Words are runs of Latin letters of ``least_length`` characters or more that occur
    ``least_count`` times or more in all texts.  ``form`` is the most frequent word
    that differs by one character (of equal ones the first in code-point order), if it is ``ratio``
    times as frequent, else null; ``root`` is the last form of forms, or the word
    itself.  ``n``, ``n_near`` and ``form_n`` count occurrences, near words and the
    form's occurrences.  Null and empty texts have no words; repeated rows count again.
    """
    words = written(count_words(docs, least_length, text).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word", F.when(enough, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n"))
    found = written(found, "spellings")
    # Forms are more frequent each time, so the way to the root ends; every step doubles what is left behind.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = written(roots, "roots")
        next_root = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(next_root, "root", "left")
        if further.where("next is not null").isEmpty():
            break
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
