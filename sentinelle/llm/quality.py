"""Quality scores from supervised subword embeddings.

Hashed words, word pairs and character n-grams each have a learned vector; a document is the
average of its vectors, and a softmax over two classes reads the average.
Training is stochastic gradient descent in numpy over a bounded sample of labels.
Since average and output are linear up to the softmax, a trained model folds into
one number per hashed feature, and only those are sent to the executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .columns import add_columns
from .samples import fit_in_one_task, labelled_sample
from .words import ALPHANUMERIC, Texts, find_words, hash_windows, hash_words, mix, texts_of

#: Documents that training reads at most; more labels are thinned out by a hash of the key.
TRAINING_DOCUMENTS = 8_000
BITS = 18
#: The feature of a word followed by itself, the same for every word.
REPEATED = np.uint64(0x5851F42D4C957F2D)
#: Lengths of the character n-grams, in bytes of UTF-8.
NGRAMS = (3, 5)


class Settings(NamedTuple):
    dimensions: int = 16
    rate: float = 1.5
    passes: int = 3
    seed: int = 7


class Model(NamedTuple):
    """What each hashed feature adds to the log-odds of class 1, before averaging, and the bias."""

    odds: np.ndarray
    bias: float


def features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, word pairs and each n-gram length: all hashed features, and where each text's begin and end."""
    words = find_words(texts, ALPHANUMERIC)
    shift = np.uint64(64 - BITS)
    h = hash_words(texts, words)
    pairs = hash_windows(h, 2)
    pairs[h[:-1] == h[1:]] = REPEATED
    begin = np.minimum(words.first[:-1], len(pairs))
    found = [
        ((h >> shift).astype(np.uint32), words.first[:-1], words.first[1:]),
        ((pairs >> shift).astype(np.uint32), begin, np.maximum(begin, words.first[1:] - 1)),
    ]
    for n in NGRAMS:
        count = max(0, len(texts.data) - n + 1)
        grams = np.full(count, n, dtype=np.uint64)
        for i in range(n):
            grams = grams << np.uint64(8) | texts.data[i : i + count]
        begin = np.minimum(texts.offsets[:-1], count)
        found.append(((mix(grams) >> shift).astype(np.uint32), begin, np.maximum(begin, np.minimum(texts.offsets[1:] - n + 1, count))))
    return found


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Fit vectors and output to documents given as (distinct features, their shares of the document)."""
    draw = np.random.default_rng(settings.seed)
    vectors = draw.uniform(-1, 1, (1 << BITS, settings.dimensions)).astype(np.float32) / settings.dimensions
    output, bias = np.zeros((settings.dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, settings.passes * len(rows)), 0
    for _ in range(settings.passes):
        for i in draw.permutation(len(rows)):
            x, share = rows[i]
            rate = settings.rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[x]
            scores = mean @ output + bias
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = output @ p
            output -= rate * np.outer(mean, p)
            bias -= rate * p
            # Each vector moves as far as a document of average spread moves its own.
            vectors[x] -= rate * share[:, None] * back * len(x) ** 0.5
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def probability(texts: Texts, model: Model) -> np.ndarray:
    """Probability of class 1 for each text; without any feature, that of the bias."""
    total, count = np.zeros(len(texts.offsets) - 1), np.zeros(len(texts.offsets) - 1)
    for found, begin, end in features(texts):
        sums = np.zeros(len(found) + 1)
        np.cumsum(model.odds[found], out=sums[1:])
        total += sums[end] - sums[begin]
        count += end - begin
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -30, 30)))


def shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of one text and the share each has in its average."""
    texts = texts_of(pa.array([text], pa.large_binary()).cast(pa.large_string()))
    found, counts = np.unique(np.concatenate([x[a[0] : b[0]] for x, a, b in features(texts)]), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_DOCUMENTS, settings: Settings = Settings(), key: str = "doc_id", text: str = "text") -> Model:
    """Train on at most about ``limit`` of the documents that ``labels`` marks with 0 or 1.

    Without any labels every text scores 0.5.
    """

    def describe(texts: Texts) -> list[bytes]:
        return [b"".join(x.tobytes() for x in shares(texts.text(i))) for i in range(len(texts.offsets) - 1)]

    def learn(xs: list[bytes], ys: list[int]) -> bytes:
        rows = [(np.frombuffer(x, np.uint32, len(x) // 8), np.frombuffer(x, np.float32, offset=len(x) // 2)) for x in xs]
        return pickle.dumps(tuple(train(rows, np.array(ys), settings)))

    return Model(*pickle.loads(fit_in_one_task(labelled_sample(docs, labels, label, limit, key, text), describe, learn)))


def score(docs: DataFrame, model: Model, name: str = "quality", text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is of good quality; empty and null texts get that of the bias."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, lambda texts: [pa.array(probability(texts, sent.value))], [(name, "double")], text, keep)
