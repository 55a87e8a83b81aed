"""Checks of the risk model: gradients, fitting, draws and the saved layout."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sentinelle import jobs
from sentinelle.plans import model as model_plans
from sentinelle.sources.store import Warehouse

from .golden import write_golden


def _batch(rows):
    return pa.RecordBatch.from_pylist(
        [{"request_id": i, "idx": idx, "val": val, "y": y} for i, (idx, val, y) in enumerate(rows)],
        schema=pa.schema([("request_id", pa.int64()), ("idx", pa.list_(pa.int32())),
                          ("val", pa.list_(pa.float64())), ("y", pa.float64())]),
    )


@pytest.fixture(scope="module")
def golden_root(spark):
    return write_golden(spark)


def test_saved_model_scores_incoming_requests(spark, golden_root):
    jobs.train_risk_model(spark, golden_root, draws=8)
    wh = Warehouse.for_source(spark, golden_root)
    enc, weights = wh.read("model_encoders"), wh.read("model_weights")
    from sentinelle.operators import labels
    from sentinelle.sources.readers import read_table

    scores = model_plans.score_requests(spark, read_table(spark, golden_root, "incoming_requests"), enc, weights,
                                        labels.error_users(jobs.typed_table(spark, golden_root, "errors")))
    got = {r["request_id"]: r for r in scores.collect()}
    assert got[13]["status"] == "bad_date" and got[13]["mean_rate"] is None
    for rid in (11, 12):
        r = got[rid]
        assert r["status"] == "ok"
        assert 0 < r["p05"] <= r["mean_rate"] * 10 and r["p05"] <= r["p95"]
        assert 0 <= r["p_error"] <= 1
