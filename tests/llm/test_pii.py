"""Personal data: regular forms against the plain patterns, and what the random field adds.

All numbers and addresses here are made up for the test.
"""

import random
import re
import time
from itertools import product

import numpy as np

from pyspark.sql import functions as F

from sentinelle.llm import pii

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            checksum = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            good = [True, kind == 1 and all(int(x) <= 255 for x in m[0].split(".")), 16 <= len(digits) <= 19 and checksum % 10 == 0, 8 <= len(digits) <= 15]
            if good[kind]:
                found.append((kind, *m.span()))
    return found


def test_regular_forms_match_the_plain_patterns():
    draw = random.Random(1)
    for _ in range(50_000):
        text = "".join(draw.choice("0123456789  ..--+()@aZ_%\n99é") for _ in range(draw.randrange(60)))
        assert pii.regular_spans(text) == plain_spans(text), text
    for text in ("4" * 20_000, "1." * 20_000, "a" * 50_000 + "@", "a@" * 20_000, "+" * 20_000):
        pii.regular_spans(text)
    assert pii.regular_spans("0" * 5000 + "1.1.1.1") == [(1, 0, 5007)]


def test_long_logs_take_time_in_proportion():
    log = "".join(f"10.0.{i % 256}.1 GET /item/{10**8 + i} by user{i}@mail.example\n" for i in range(100_000)) + "x" * 1_000_000
    begin = time.process_time()
    found = pii.mentions(log, pii.regular_spans(log))
    assert len(found.spans) == 300_000
    assert time.process_time() - begin < 60


def test_messages_agree_with_all_labellings():
    draw = np.random.default_rng(0)
    model = pii.Model(draw.normal(size=(pii.FEATURES, 5)), draw.normal(size=(5, 5)) / 4, 0.5)
    for links in ([], [(0, 2)], [(0, 3), (1, 3)]):
        features = draw.integers(0, 2, (4, pii.FEATURES)).astype(np.float32) / 4
        found = pii.Mentions([], features, np.array([0, 2, 0, 0]), np.array(links, np.int64).reshape(-1, 2))
        exact = np.zeros((4, 5))
        for labels in product(range(5), repeat=4):
            if labels[1] == 2:
                total = sum(features[i] @ model.single[:, k] for i, k in enumerate(labels)) + sum(model.chain[a, b] for a, b in zip(labels, labels[1:])) + sum(model.same * (labels[a] == labels[b]) for a, b in links)
                exact[range(4), labels] += np.exp(total)
        exact /= exact.sum(axis=1, keepdims=True)
        # Exact without loops, near where links close one.
        assert np.abs(pii.label(found, model, 100) - exact).max() < (0.03 if links else 1e-6)


def documents(spark):
    draw = random.Random(3)

    def phone():
        return f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"

    texts = [f"call {phone()} or mail sam.{i}@mail.example.com from 10.0.{i}.1, order {draw.randint(10**7, 10**9)}" for i in range(60)]
    texts += ["Ring +1 (407) 555-7210 today. The number 407-555-7210 is free, 123-456-7890 is not ours.", None, "", "no data", "4111 1111 1111 1111 é x@y.example"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts


def test_field_adds_repeated_mentions_and_keeps_regular_ones(spark):
    docs, texts = documents(spark)
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs, pii.fit(docs)).collect()}
    for i, text in enumerate(texts):
        known = [(pii.KINDS[k], a, b) for k, a, b in plain_spans(text or "")]
        assert [tuple(s) for s in found[i]["regular"]] == known
        added = [(text[s["start"] : s["end"]], s["kind"]) for s in found[i]["personal"] if tuple(s) not in known]
        assert added == ([("407-555-7210", "phone")] if i == 60 else [])


def test_redaction(spark):
    docs, texts = documents(spark)
    docs = docs.withColumns({"_text": F.lit(1), "_Missing": F.lit(2), "_whole": F.lit(3)})
    redacted = pii.redact(docs, pii.fit(docs))
    assert redacted.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert found[60] == "Ring [PHONE] today. The number [PHONE] is free, 123-456-7890 is not ours."
    assert (found[61], found[62], found[63], found[64]) == (None, "", "no data", "[CARD] é [EMAIL]")
    assert pii.redact(docs.limit(0), pii.fit(docs.limit(0))).count() == 0


def test_phone_numbers_are_found_again_with_other_digits_in_front(spark):
    docs, _ = documents(spark)
    model = pii.fit(docs)
    for text, expected in {
        "Ring +33 6 12 34 56 78 today, or 06 12 34 56 78, not 06 12 34 56 79.": "Ring [PHONE] today, or [PHONE], not 06 12 34 56 79.",
        "Ring 06 12 34 56 78 today, abroad +33 6 12 34 56 78.": "Ring [PHONE] today, abroad [PHONE].",
        "Ring +1 (407) 555-7210 today, or 555-7210, not 555-7211.": "Ring [PHONE] today, or [PHONE], not 555-7211.",
        "Ring +298 123456 today, or 011 298 123456.": "Ring [PHONE] today, or [PHONE].",
    }.items():
        assert pii.redacted(text, model) == expected
