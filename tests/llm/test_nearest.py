"""Nearest neighbours against all cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinelle.llm.nearest import nearest


@pytest.mark.parametrize("blocks", [(8192, 8192), (5, 37)])
def test_nearest_match_all_cosines(spark, blocks):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(300, 24)).astype(np.float32)
    vectors[100:180] = vectors[20]  # many equal vectors, a query's own among them
    vectors[200:220] = vectors[0] + draw.normal(size=(20, 24)) * 1e-3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1010, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [float("inf")] * 24), (1020, [1.0, 2.0]), (1021, [2.0, 1.0]), (None, [1.0] * 24), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("clashes")).repartition(4)
    found = nearest(table, F.col("vec_id") % 10 == 0, 5, query_block=blocks[0], vector_block=blocks[1]).collect()
    wide = vectors.astype(float)
    units = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    for q in range(0, 300, 10):
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        cosines = np.round(units @ units[q], 12)
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-cosines[i], i))[:5]
        assert [r["vec_id"] for r in mine] == best
        assert np.allclose([r["score"] for r in mine], cosines[best], atol=1e-11)
    assert [(r["rank"], r["vec_id"], round(r["score"], 9)) for r in found if r["query_id"] == 1020] == [(1, 1021, 0.8)]
    assert {r["query_id"] for r in found} == {*range(0, 300, 10), 1020}
    assert nearest(table.limit(0), F.lit(True)).count() == 0
