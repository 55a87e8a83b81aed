"""Benchmark passages in documents against a plain search."""

import re

import pytest
from pyspark.sql import functions as F

from sentinelle.llm.contamination import cut_passages, find_passages, hit_words, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, n):
    own = words(text)
    hit, ids = [False] * len(own), set()
    for key, item in items:
        w = words(item)
        size = min(n, len(w))
        runs = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in runs:
                hit[i : i + size] = [True] * size
                ids |= {str(key)} - {"None"}
    return len(own), sum(hit), sorted(ids)


@pytest.fixture(scope="module")
def tables(spark, prose):
    items = [(i, prose(i, 25)) for i in range(12)] + [(100, "Short Item!"), (9, "été über 12"), (None, prose(50, 12)), (101, None), (102, "..."), (5, prose(5, 25)), (103, prose(3, 15))]
    docs = [prose(100 + i, 80) for i in range(10)]
    docs += [f"{prose(60, 20)} {prose(3, 25).upper().replace(' ', ', ')} {prose(61, 20)} {prose(4, 25)}", f"{prose(5, 9)} x", " ".join(prose(5, 25).split()[3:13]),
             "a short-item b", "short", "item", "ÉTÉ über 12", "été über\n12", prose(50, 12), None, "", "?!", "short item " * 40, prose(7, 25) + prose(7, 25)]
    docs += [docs[10]]
    rows = [(i, t) for i, t in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items", F.lit("clashes")).withColumn("n_words", F.lit(None).cast("int"))
    return frame.repartition(3), spark.createDataFrame(items, "item_id long, text string"), rows, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_passages_match_a_plain_search(tables, block_bytes):
    docs, benchmark, rows, items = tables
    found = find_passages(docs, benchmark, 10, block_bytes=block_bytes).select("doc_id", "n_words", hit_words().alias("n_hit"), "items")
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {k: plain(t, items, 10) for k, t in rows}


def test_clean_documents_stay_as_they_are(tables):
    docs, benchmark, rows, items = tables
    clean = {k: t for k, t in rows if not plain(t, items, 10)[1]}
    left = without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == clean
    cut = {r["doc_id"]: r["text"] for r in cut_passages(docs, benchmark).collect()}
    assert {k: cut[k] for k in clean} == clean
    assert words(cut[10]) == words(rows[10][1])[:20] + words(rows[10][1])[45:65]


def test_empty_sides(spark, tables):
    docs, benchmark, rows, _ = tables
    assert find_passages(docs.limit(0), benchmark).count() == 0
    assert without_contaminated(docs, benchmark.limit(0)).count() == len(rows)
