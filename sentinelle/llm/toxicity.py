"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning
rate, and the L1 term keeps all but a few thousand weights at exactly zero, so
the model is a short list that is cheap to send to every executor.  A feature
counts once per document, however often it occurs.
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
from .words import ALPHANUMERIC, Texts, find_words, hash_windows, hash_words, mix, window_rows

#: Documents that training reads at most; more labels are thinned out by a hash of the key.
TRAINING_DOCUMENTS = 15_000
BITS = 22


class Settings(NamedTuple):
    """``l1`` is for one document and grows with the square root of their number, as the noise does that it must exceed."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.27
    l2: float = 1.0
    passes: int = 5


class Model(NamedTuple):
    """Non-zero weights by feature, in order of the feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of some texts and the row each belongs to: words, pairs of neighbours, and pairs one or two words apart."""
    words = find_words(texts, ALPHANUMERIC)
    h = hash_words(texts, words)
    rows = np.repeat(np.arange(len(texts.offsets) - 1, dtype=np.int32), np.diff(words.first))
    found, owners = [h], [rows]
    for reach in (2, 3, 4):
        if len(h) < reach:
            break
        inside = window_rows(words, reach)
        pair = hash_windows(h, 2) if reach == 2 else mix(h[: len(inside)] * np.uint64(2 * reach + 1) + h[reach - 1 :])
        found.append(pair[inside])
        owners.append(rows[: len(inside)][inside])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.uint32), np.concatenate(owners)


def train(rows: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """FTRL-proximal over documents given as arrays of distinct features, in the order given."""
    a, b, l1, l2, passes = settings
    l1 *= len(rows) ** 0.5
    z, n = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)
    rate = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    intercept, seen = float(np.log(rate / (1 - rate))), 1.0
    for _ in range(passes):
        for x, y in zip(rows, labels):
            zx, nx = z[x], n[x]
            root = np.sqrt(nx)
            w = -np.sign(zx) * np.maximum(np.abs(zx) - l1, 0) / ((b + root) / a + l2)
            g = 1 / (1 + np.exp(-np.clip(float(w.sum()) + intercept, -30, 30))) - float(y)
            z[x] = zx + g - (np.sqrt(nx + g * g) - root) / a * w
            n[x] = nx + g * g
            seen += g * g
            intercept -= 0.1 * g / seen**0.5
    w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((b + np.sqrt(n)) / a + l2)
    kept = np.flatnonzero(w)
    return Model(kept.astype(np.uint32), w[kept], intercept)


def train_scaled(rows: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings(), folds: int = 3) -> Model:
    """Train on all rows, with scores scaled to be probabilities.

    The L1 term keeps scores of rare labels too low.  Models trained without a fold
    each score it, and the slope and intercept that fit these scores best are put into the weights.
    """
    model = train(rows, labels, settings)
    if not 0 < labels.sum() < len(labels):
        return model
    fold, scores = np.arange(len(rows)) % folds, np.zeros(len(rows))
    for out in range(folds):
        inner = train([x for x, f in zip(rows, fold) if f != out], labels[fold != out], settings)
        weights = np.zeros(1 << BITS, np.float32)
        weights[inner.features] = inner.weights
        scores[fold == out] = [weights[x].sum() + inner.intercept for x, f in zip(rows, fold) if f == out]
    slope, intercept = _logistic(scores, labels)
    return Model(model.features, (slope * model.weights).astype(np.float32), slope * model.intercept + intercept) if slope > 0 else model


def _logistic(scores: np.ndarray, labels: np.ndarray, pull: float = 0.1) -> tuple[float, float]:
    """Slope and intercept of the labels' log-odds by the scores, drawn a little towards the scores themselves."""
    x, found, start = np.stack([scores, np.ones(len(scores))], axis=1), np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(2), x.T @ (labels - p) - pull * (found - start))
        found = found + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def distinct_features(texts: Texts) -> list[np.ndarray]:
    """Each text's features, once each and sorted."""
    found, rows = features(texts)
    both = np.unique(rows.astype(np.uint64) << np.uint64(32) | found)
    cuts = np.searchsorted(both, np.arange(1, len(texts.offsets) - 1, dtype=np.uint64) << np.uint64(32))
    return np.split(both.astype(np.uint32), cuts)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_DOCUMENTS, settings: Settings = Settings(), key: str = "doc_id", text: str = "text") -> Model:
    """Train on at most about ``limit`` of the documents that ``labels`` marks with 0 or 1.

    Without any labels the model has no weights and scores every text 0.5.
    """

    def describe(texts: Texts) -> list[bytes]:
        return [x.tobytes() for x in distinct_features(texts)]

    def learn(xs: list[bytes], ys: list[int]) -> bytes:
        return pickle.dumps(tuple(train_scaled([np.frombuffer(x, np.uint32) for x in xs], np.array(ys, float), settings)))

    return Model(*pickle.loads(fit_in_one_task(labelled_sample(docs, labels, label, limit, key, text), describe, learn)))


def score(docs: DataFrame, model: Model, name: str = "toxicity", text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is toxic; empty and null texts get that of the intercept.

    Each row is scored by itself: repeated rows get equal scores, and long texts count all their words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    tables: list[np.ndarray] = []

    def compute(texts: Texts) -> list[pa.Array]:
        if not tables:
            tables.append(np.zeros(1 << BITS, np.float32))
            tables[0][sent.value.features] = sent.value.weights
        weights = tables[0]
        found, rows = features(texts)
        hits = np.flatnonzero(weights[found])
        both = np.unique(rows[hits].astype(np.uint64) << np.uint64(32) | found[hits])
        total = np.bincount((both >> np.uint64(32)).astype(np.int64), weights[both.astype(np.uint32)], len(texts.offsets) - 1)
        return [pa.array(1 / (1 + np.exp(-np.clip(total + sent.value.intercept, -30, 30))))]

    return add_columns(docs, compute, [(name, "double")], text, keep)
