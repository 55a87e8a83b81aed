"""Spelling variants against comparing every two words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sentinelle.llm import spelling
from sentinelle.llm.spelling import WordIndex, spelling_variants


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, least_length=6, least_count=5, ratio=5):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if differ_by_one(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), words.get(form[w])


@pytest.mark.parametrize("index_words", [50, 40_000])
def test_variants_equal_comparing_all_words(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    draw = random.Random(1)
    words = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(250)] + ["aaaaaa" + "b" * i for i in range(40)] + ["Àbcdef", "àbcdef", "a×bcdef", "straßen", "z" * 3000, "z" * 2999]
    chain = ["colour"] * 300 + ["coluor"] * 7 + ["colouur"] * 50 + ["coloouur"] * 6 + ["Colouurs"] * 5
    tokens = [w for w in words for _ in range(draw.choice([1, 4, 5, 6, 30, 180]))] + chain
    draw.shuffle(tokens)
    texts = [None, "", "œuvre Ωmega 12a34", *(draw.choice(" \n,.-7") .join(tokens[i : i + 90]) for i in range(0, len(tokens), 90))]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(5)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(texts), key=str)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short 1",)], "text string")).count() == 0


def test_search_goes_past_letters_that_the_index_lacks():
    index = WordIndex(["abcdef", "bbcdef", "abcdeff"])
    found = index.one_error(["xbcdef", "abcxef", "abcdef"], np.array([3, 3, 3]))
    assert sorted((int(a), int(b)) for a, b in zip(*found)) == [(0, 0), (0, 1), (2, 1)]
