"""Common lines against a plain count of every line."""

import random
from collections import Counter

import numpy as np
import pytest

from sentinelle.llm.common_lines import Shard, drop_common_lines, hashes_of

SPACE = " \t\n\x0b\x0c\r"


def plain(texts, least_docs, least_chars):
    """(lines, dropped, text) of each text, by one dictionary."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    found = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if found[key(line)] < least_docs or len(key(line)) < least_chars]
        yield len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)


@pytest.mark.parametrize("least_chars", [0, 1, 4])
def test_lines_of_many_documents_go(spark, least_chars):
    draw = random.Random(0)
    pool = ["Menu", " menu\t", "MENU\r", "É menu", "é menu", "", " ", " menu", "all rights reserved", "ab", "日本語", "日本語です", *(f"line {i}" for i in range(60))]
    texts = [None, "", "\n", "Menu", "x" * 100_000, "menu\n" * 5000, *("\n".join(draw.choices(pool, k=draw.randint(1, 12))) for _ in range(80))]
    rows = [(i // 2, text, "kept", "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `odd name` string, n_lines string").repartition(7)
    found = drop_common_lines(docs, 10, least_chars)
    assert found.columns == ["doc_id", "text", "odd name", "n_lines", "n_dropped"]
    expected = Counter((i // 2, *row) for i, row in enumerate(plain(texts, 10, least_chars)))
    assert Counter((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in found.collect()) == expected


def test_nothing_to_drop(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(none).count() == 0
    assert drop_common_lines(spark.createDataFrame([(1, "a\nb")], none.schema)).collect() == [(1, "a\nb", 2, 0)]


def test_shard_knows_its_lines_and_no_others():
    hashes = hashes_of([b"line %d" % i for i in range(60_000)])
    counts = np.random.default_rng(0).integers(1, 70_000, 50_000)
    shard = Shard.build(hashes[:50_000], counts)
    assert len(shard.counts) == 50_000 and shard.bits.nbytes * 8 < 4 * 50_000
    assert (shard.look_up(hashes[:50_000]) == counts).all()
    assert not shard.look_up(hashes[50_000:]).any()
