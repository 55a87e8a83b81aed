"""Toxicity and quality on held-out documents made for the test."""

import random

import pytest
from pyspark.sql import functions as F

from sentinelle.llm import quality, toxicity


@pytest.fixture(scope="module")
def corpus(spark, prose):
    draw = random.Random(0)
    rude = ["blarg", "snork", "fuzzle"]  # stand-ins for insults
    rows = []
    for i in range(900):
        words = prose(i, draw.randint(20, 200)).split()
        toxic, good = i % 5 == 0, i % 3 != 0
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(rude)
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words[:30] for _ in range(8)]
        rows.append((i, " ".join(words), int(toxic), int(good)))
    rows += [(1000, None, 0, 1), (1001, "", 0, 1), (1002, "...", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").repartition(4)


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_accuracy(corpus, operator, label):
    docs, labels = corpus.select("doc_id", "text", F.lit("en").alias("score")), corpus.drop("text")
    model = operator.fit(docs, labels.where("doc_id % 4 != 0"), label)
    scored = operator.score(docs, model, "score")
    assert scored.columns == docs.columns and scored.count() == corpus.count()
    assert scored.where("score is null or score not between 0 and 1").count() == 0
    held_out = scored.join(labels, "doc_id").where(f"doc_id % 4 = 0 and {label} is not null and text is not null and text != ''")
    right = held_out.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right >= 0.95


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality, "quality")])
def test_without_labels_or_documents(corpus, operator, label):
    docs = corpus.select("doc_id", "text")
    model = operator.fit(docs, corpus.where("false"), label)
    assert {round(r[0], 6) for r in operator.score(docs, model, "p", keep=[]).collect()} == {0.5}
    assert operator.score(docs.limit(0), model).count() == 0
