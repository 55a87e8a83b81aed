"""Near duplicates and shared passages against direct comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sentinelle.llm import simhash
from sentinelle.llm.components import connected_components
from sentinelle.llm.passages import shared_passages


def plain_fingerprint(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    ones = [sum(xxhash.xxh64_intdigest(r, 42) >> b & 1 for r in runs) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(runs))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_comparison_finds_exactly_the_pairs_within_the_radius():
    draw = np.random.default_rng(0)
    for n in (2, 63, 64, 65, 300):
        for radius in (0, 1, 3, 4, 7):
            prints = draw.integers(0, 1 << 63, n, dtype=np.uint64)
            for i in range(n // 2):
                prints[i] = prints[draw.integers(n)]
                for _ in range(draw.integers(7)):
                    prints[i] ^= np.uint64(1 << int(draw.integers(64)))
            got = np.unpackbits(simhash.within_radius(prints, radius).view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)
            np.fill_diagonal(got, True)
            assert (got == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


@pytest.mark.parametrize("count", [10, 10**7, 10**9, 10**12])
def test_shared_blocks_cover_all_close_pairs(count):
    masks = simhash.shared_blocks(count, 4)
    draw = random.Random(count)
    for _ in range(2000):
        change = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not mask & change for mask in masks)


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)]
    links = [*chain, *star, (500, 501), (501, 502), (502, 500), (-3, 500), (9, 9), (7, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link} - {9}
    assert found == smallest_reachable(nodes, [link for link in links if link != (9, 9)])


def test_near_duplicates_match_all_pairs(spark, prose, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    base = prose(1, 400)
    texts = [None, "", " \n", "One", "one", "a b c", base, base.upper(), base + " more", *(prose(i, 60) for i in range(40))]
    draw = random.Random(5)
    for _ in range(60):  # a large group of near copies
        words = base.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(1000 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {1000 - i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    assert {k: r["fingerprint"] % (1 << 64) for k, r in rows.items()} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {k: r["component_id"] for k, r in rows.items()} == smallest_reachable(prints, linked)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in rows.values()}


def test_one_row_stays_of_each_component_whatever_the_keys(spark, prose):
    a, b, c, d, e = (prose(300 + i, 80) for i in range(5))
    rows = [(1, a), (1, a), (2, a.upper())]  # the smallest key is repeated
    rows += [(3, b), (4, b), (4, c)]  # key 4 is used for two texts
    rows += [(None, d), (None, d), (None, e), (9, e), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = sorted(((r["doc_id"], r["text"]) for r in simhash.keep_one(docs).collect()), key=str)
    assert kept == sorted([(1, a), (3, b), (4, c), (None, d), (9, e)], key=str)


def test_near_duplicates_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert shared_passages(none).count() == 0


def spans_in_common(docs):
    """(document, first, end) of all runs of words whose every window of 50 is in another document."""
    where = defaultdict(set)
    words = {k: (t or "").lower().split() for k, t in docs.items()}
    for k, w in words.items():
        for i in range(len(w) - 49):
            where[tuple(w[i : i + 50])].add(k)
    expected = set()
    for k, w in words.items():
        hit = [len(where[tuple(w[i : i + 50])]) > 1 for i in range(max(0, len(w) - 49))]
        covered = [any(hit[max(0, i - 49) : i + 1]) for i in range(len(w))]
        edges = [i for i in range(len(w) + 1) if (covered[i - 1] if i else False) != (covered[i] if i < len(w) else False)]
        expected |= {(k, a, b) for a, b in zip(edges[::2], edges[1::2])}
    return expected


def test_shared_passages_match_all_windows(spark, prose):
    passage, tail = prose(900, 120), prose(901, 49)
    docs = {i: prose(i, 150) for i in range(20)}
    for i in range(5):
        docs[i] = f"{prose(100 + i, 30)} {passage} {prose(200 + i, 40)}"
    docs[5] += " " + " ".join(passage.split()[20:70])  # exactly 50 words of it
    docs[6] += " " + " ".join(passage.split()[20:69])  # one word too few
    docs[7], docs[8] = f"{tail} {docs[7]}", f"{tail} {docs[8]}"
    docs[9] = docs[10] = prose(77, 50)
    docs[11] = f"{prose(78, 60)} {prose(78, 60)}"  # repeats itself only
    docs |= {21: None, 22: "", 23: "a a a a " * 300, 24: "\n".join(docs[12].upper().split())}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("first", F.lit(1)).repartition(7)
    found = {(r["doc_id"], r["first"], r["end"]) for r in shared_passages(table, 50).collect()}

    expected = spans_in_common(docs)
    assert found == expected
    assert {5, 0, 4, 9, 10, 12, 24} <= {k for k, *_ in expected} and not {6, 7, 8, 11, 23} & {k for k, *_ in expected}


def test_passages_are_found_between_texts_that_share_only_their_middle(spark, prose):
    draw = random.Random(5)
    docs = {}
    for i in range(150):
        words = prose(600 + i % 3, 260).split()
        at = draw.randint(0, 70)
        while at < len(words):
            words[at] = f"edit{i}x{at}"
            at += draw.randint(30, 62)
        docs[i] = " ".join(words)
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    found = {(r["doc_id"], r["first"], r["end"]) for r in shared_passages(table, 50).collect()}
    assert found == spans_in_common(docs)
