"""Personal data in whole texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks find the regular forms.  A skip-chain conditional random
field then labels the other numbers and addresses of each document: neighbours in
the text share one potential, and distant mentions of the same number or name share
another, so that a phone number written once in full and later without its prefix
gets one label.  Labels are inferred by loopy message passing.  The field is trained
on the patterns' own finds, by pseudo-likelihood.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import add_columns, free_name, named
from .samples import fit_in_one_task
from .words import Texts

KINDS = ("email", "ip", "card", "phone")
#: Documents that training reads at most, picked by a hash of the key.
TRAINING_DOCUMENTS = 20_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9+][0-9 .()-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD_AT = re.compile(r"(?:(?<![^\s@])[^\s@]*+)?@[^\s@]*")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]

#: What the potential of equal labels over a link is before training: texts that repeat a number seldom mean two things by it.
SAME = 4.0


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def regular_spans(text: str) -> list[Span]:
    """(kind, start, end) of all regular forms, by kind and start.  A match that fails its check is dropped whole."""
    found: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    for numbers in _NUMBERS.finditer(text):
        a, b = numbers.span()
        if b - a < 7:
            continue
        found += [(1, *m.span()) for m in _IP.finditer(text, a, b) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        if b - a >= 16:
            found += [(2, *m.span()) for m in _CARD.finditer(text, a, b) if 16 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d)]
        if text[a] == "+":
            found += [(3, *m.span()) for m in _PHONE.finditer(text, a, b) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


class Mentions(NamedTuple):
    """Possible personal data of one text in order: spans, features, known labels (0: none) and links to earlier mentions of the same."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    links: np.ndarray


#: The label of phone numbers, and the digits that a mention of one has at least.
PHONE, LEAST_DIGITS = KINDS.index("phone") + 1, 7
#: Digits up to 20, dots up to 4, and whether there is an @, a plus, a bracket, a space or hyphen, a check digit.
FEATURES = 21 + 5 + 5


def mentions(text: str, known: list[Span]) -> Mentions:
    """Regular forms, and all other words with an @ and numbers of 7 digits or more."""
    covered: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in known):
        if covered and a < covered[-1][1]:
            a, b = covered[-1][0], max(b, covered.pop()[1])
        covered.append((a, b))
    begins, ends = [a for a, _ in covered], [b for _, b in covered]

    def inside(a: int, b: int) -> list[tuple[int, int]]:
        return covered[bisect_right(ends, a) : bisect_left(begins, b)]

    others = [m.span() for m in _WORD_AT.finditer(text)] if "@" in text else []
    for numbers in _NUMBERS.finditer(text):
        a, b = numbers.span()
        if b - a < 7:
            continue
        # What the regular forms leave of a run of numbers.
        edges = [a, *(x for span in inside(a, b) for x in span), b]
        for low, high in zip(edges[::2], edges[1::2]):
            piece = text[low:high] if low < high else ""
            if len(_NOT_DIGIT.sub("", piece)) >= 7:
                start = low + len(piece) - len(piece.lstrip(" .)-"))
                opened = start and text[start - 1] == "(" and piece.count(")") > piece.count("(")
                others.append((start - opened, high - len(piece) + len(piece.rstrip(" .(+-"))))
    free = [(0, a, b) for a, b in others if not inside(a, b)]
    nodes = sorted([(kind + 1, a, b) for kind, a, b in known] + free, key=lambda x: x[1:])
    rows, links, last = np.zeros((len(nodes), FEATURES), np.float32), set(), {}
    phones = {_dialled(text[a:b]): i for i, (kind, a, b) in enumerate(nodes) if kind == PHONE}
    endings = {number[-n:]: i for number, i in phones.items() for n in range(LEAST_DIGITS, len(number) + 1)}
    for i, (kind, a, b) in enumerate(nodes):
        piece = text[a:b]
        digits = _NOT_DIGIT.sub("", piece)
        rows[i, min(len(digits), 20)] = 1
        rows[i, 21 + min(piece.count("."), 4)] = 1
        rows[i, 26:] = "@" in piece, "+" in piece, "(" in piece, " " in piece or "-" in piece, 16 <= len(digits) <= 19 and luhn(digits)
        name = piece.partition("@")[0].lower() if "@" in piece else digits[-10:]
        if name in last:
            links.add((last[name], i))
        last[name] = i
        if phones and not kind and "@" not in piece:
            # A phone number with fewer digits in front than in its regular form, or with more.
            number = _dialled(piece)
            longer = (phones.get(number[-n:]) for n in range(LEAST_DIGITS, min(len(number), 15) + 1))
            phone = endings.get(number, next((p for p in longer if p is not None), None))
            if phone is not None:
                links.add((min(phone, i), max(phone, i)))
    return Mentions([(a, b) for _, a, b in nodes], rows, np.array([k for k, _, _ in nodes], np.int64), np.array(sorted(links), np.int64).reshape(-1, 2))


def _dialled(number: str) -> str:
    """The digits without leading zeros, which depend on where one calls from."""
    return _NOT_DIGIT.sub("", number).lstrip("0")


class Model(NamedTuple):
    """Log-potentials of a mention's features, of neighbouring labels, and of equal labels over a link."""

    single: np.ndarray
    chain: np.ndarray
    same: float


def train(documents: Sequence[Mentions], steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Model:
    """Fit by pseudo-likelihood: each label given its features and the labels around it.

    Irregular mentions count as no personal data, except those linked to a regular
    one: what they are is what the field is to find out, so they are left out.
    """
    size = len(KINDS) + 1
    single, chain, same = np.zeros((FEATURES, size)), np.zeros((size, size)), SAME
    xs, ys, before, after, linked, use = [], [], [], [], [], []
    for d in documents:
        eye = np.eye(size)[d.labels]
        none = np.zeros((1, size))
        near = np.zeros_like(eye)
        np.add.at(near, d.links[:, 0], eye[d.links[:, 1]])
        np.add.at(near, d.links[:, 1], eye[d.links[:, 0]])
        xs.append(d.features)
        ys.append(eye)
        before.append(np.concatenate([none, eye[:-1]]))
        after.append(np.concatenate([eye[1:], none]))
        linked.append(near)
        use.append((d.labels > 0) | (near[:, 1:].sum(axis=1) == 0))
    if not xs or not np.concatenate(use).any():
        return Model(single, chain, same)
    x, y, b, a, n = (np.concatenate(v)[np.concatenate(use)] for v in (xs, ys, before, after, linked))
    for _ in range(steps):
        scores = x @ single + b @ chain + a @ chain.T + same * n
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        off = (y - p) / len(y)
        single += rate * (x.T @ off - decay * single)
        chain += rate * (b.T @ off + off.T @ a - decay * chain)
        same += rate * len(y) / max(1.0, n.sum()) * (float((n * off).sum()) - decay * (same - SAME))
    return Model(single, chain, same)


def label(found: Mentions, model: Model, rounds: int = 10) -> np.ndarray:
    """Probability of each label for each mention, by loopy message passing; known labels are fixed."""
    n, size = len(found.labels), len(KINDS) + 1
    own = found.features @ model.single
    known = found.labels > 0
    own[known] = -1e3
    own[known, found.labels[known]] = 0
    steps = np.stack([np.arange(n - 1), np.arange(1, n)], axis=1) if n > 1 else np.zeros((0, 2), np.int64)
    edges = np.concatenate([steps, found.links])
    pair = np.concatenate([np.broadcast_to(model.chain, (len(steps), size, size)), np.broadcast_to(model.same * np.eye(size), (len(found.links), size, size))])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    sent = np.zeros((len(source), size))
    back = np.roll(np.arange(len(source)), len(edges))
    for _ in range(rounds if len(edges) else 0):
        belief = own.copy()
        np.add.at(belief, target, sent)
        new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
        sent = (sent + new - new.max(axis=1, keepdims=True)) / 2
    np.add.at(own, target, sent)
    p = np.exp(own - own.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def all_spans(text: str, model: Model | None, sure: float = 0.5) -> tuple[list[Span], list[Span]]:
    """Regular spans, and those that the field adds: labels more likely than ``sure`` that a link supports."""
    known = regular_spans(text)
    if model is None or not known:
        return known, []
    found = mentions(text, known)
    linked = np.unique(found.links)
    if not len(linked) or found.labels[linked].all():
        return known, []
    p = label(found, model)
    best = p.argmax(axis=1)
    return known, sorted((int(best[i]) - 1, *found.spans[i]) for i in linked if not found.labels[i] and best[i] and p[i, best[i]] > sure)


def fit(docs: DataFrame, limit: int = TRAINING_DOCUMENTS, key: str = "doc_id", text: str = "text") -> Model:
    """Train the field on about ``limit`` documents at most; it needs no labels."""
    share = min(1.0, limit / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64(F.lit("sample"), named(key)), F.lit(1_000_000)) < share * 1_000_000)
    sample = sample.select(named(key).alias("key"), F.lit(0).alias("label"), named(text).alias("text"))

    def describe(texts: Texts) -> list[bytes]:
        rows = (texts.text(i).decode() for i in range(len(texts.offsets) - 1))
        found = (mentions(t, regular_spans(t)) for t in rows)
        return [pickle.dumps(tuple(m[1:])) if len(m.labels) else b"" for m in found]

    def learn(xs: list[bytes], _: list[int]) -> bytes:
        return pickle.dumps(tuple(train([Mentions([], *pickle.loads(x)) for x in xs if x])))

    return Model(*pickle.loads(fit_in_one_task(sample, describe, learn)))


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _arrays(rows: list[list[Span]]) -> pa.Array:
    flat = [s for row in rows for s in row]
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array([KINDS[k] for k, _, _ in flat], pa.string()), pa.array([a for _, a, _ in flat], pa.int32()), pa.array([b for _, _, b in flat], pa.int32())], ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def find_personal_data(docs: DataFrame, model: Model | None = None, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``regular`` and ``personal``: the spans the patterns find, and those with what the field adds.

    Spans hold kind, start and end in characters, by kind (in the order of ``KINDS``) and start.
    Null and empty texts have none.  Without a model both columns are equal.  Each row is
    judged by itself, so repeated rows get the same spans; long texts are read whole, in time that grows with their length.
    """

    def compute(texts: Texts) -> list[pa.Array]:
        found = [all_spans(texts.text(i).decode(), model) for i in range(len(texts.offsets) - 1)]
        return [_arrays([known for known, _ in found]), _arrays([sorted(known + more) for known, more in found])]

    return add_columns(docs, compute, [("regular", _SPANS), ("personal", _SPANS)], text, keep)


def redact(docs: DataFrame, model: Model | None = None, text: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in square brackets, e.g. ``[EMAIL]``.

    Overlapping spans are replaced together, by the kind of the first.  Null texts stay null.
    """

    def compute(texts: Texts) -> list[pa.Array]:
        return [pa.array([redacted(texts.text(i).decode(), model) for i in range(len(texts.offsets) - 1)], pa.string())]

    columns, missing, whole = docs.columns, free_name(docs, "_missing"), free_name(docs, "_whole")
    sent = docs.withColumn(missing, named(text).isNull()).withColumnRenamed(text, whole)
    found = add_columns(sent, compute, [(text, "string")], whole, [missing, *(c for c in columns if c != text)])
    return found.withColumn(text, F.when(~named(missing), named(text))).select(*map(named, columns))


def redacted(text: str, model: Model | None) -> str:
    known, more = all_spans(text, model)
    parts, at = [], 0
    for kind, start, end in sorted(known + more, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
