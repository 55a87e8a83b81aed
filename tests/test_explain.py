"""Reasons and forecasts of the saved model, and tables restored from exports, against plain versions."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sentinelle import jobs
from sentinelle.functions.parse import parse_money
from sentinelle.plans import model as model_plans
from sentinelle.sources import blocklog
from sentinelle.sources.store import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_reduced_request_scored_in_full(spark, data_dir, folder):
    root = str(data_dir / folder)
    weights = defaultdict(float)
    for r in spark.read.parquet(f"{root}/model_weights.parquet").where("draw = 0").collect():
        weights[r["param"], r["unit"], r["kind"], r["name"]] = r["value"]

    def rate(inputs):
        eta = weights["b2", None, None, None]
        for u in range(10):
            pre = weights["b1", u, None, None] + sum(v * weights["w1", u, kind, name] for (kind, name), v in inputs.items())
            eta += weights["w2", u, None, None] * max(pre, 0)
        return math.exp(min(eta, 89))

    found = defaultdict(dict)
    for r in jobs.explain_request_risk(spark, root).collect():
        assert (r["kind"], r["name"]) not in found[r["request_id"]]
        found[r["request_id"]][r["kind"], r["name"]] = (r["value"], r["rate"], r["rate_without"])
    expected = {r["request_id"]: r["rate"] for r in jobs.expected_errors(spark, root).collect()}
    assert set(found) == set(expected)
    assert sum(map(len, found.values())) == jobs.scoring_features(spark, root).count()
    for request, inputs in found.items():
        values = {key: value for key, (value, _, _) in inputs.items()}
        for key, (_, whole, without) in inputs.items():
            assert whole == pytest.approx(expected[request], rel=1e-9)
            assert without == pytest.approx(rate({k: v for k, v in values.items() if k != key}), rel=1e-9)


def test_backtest_counts_every_request_and_its_day(spark, data_dir):
    root = str(data_dir / "sf0.001")
    found = {r["day"]: r for r in jobs.backtest_saved_model(spark, root).collect()}
    encoders, weights = jobs._saved_model(spark, root)
    requests, errors = jobs._typed(spark, root, "requests", "errors")
    rates = model_plans.posterior_rates(spark, requests, encoders, weights, jobs.error_users(spark, root))
    by_request = rates.groupBy("request_id").agg(F.avg("rate").alias("rate"), F.avg(1 - F.exp(-F.col("rate"))).alias("p"))
    days = requests.join(by_request, "request_id").groupBy(F.to_date("ts").alias("day")).agg(F.count("*").alias("n"), F.avg("rate").alias("rate"), F.avg("p").alias("p")).collect()
    happened = {r["day"]: r["count"] for r in errors.groupBy(F.to_date("ts").alias("day")).count().collect()}
    assert len(days) == len(found)
    for r in days:
        got = found[r["day"]]
        assert (got["requests"], got["daily_errors"]) == (r["n"], happened.get(r["day"], 0))
        assert (got["forecast_errors"], got["forecast_p_error"]) == pytest.approx((r["rate"], r["p"]), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_records_hold_the_parsed_fields(spark, data_dir, folder):
    root = str(data_dir / folder)
    fields = defaultdict(dict)
    for r in blocklog.parse_bodies(spark.read.parquet(f"{root}/log_exports.parquet")).collect():
        fields[r["export_id"], r["source"], r["record_no"]][r["field"]] = r["value"]
    expected = {key: [values.get(f) for f in blocklog.EXPORT_FIELDS[key[1]]] for key, values in fields.items() if key[1] in blocklog.EXPORT_FIELDS}
    found = jobs.restore_exported_tables(spark, root).collect()
    assert {tuple(r)[:3]: r["cells"] for r in found} == expected and len(found) == len(expected) > 0
    wh = Warehouse.for_source(spark, root)
    for source, names in blocklog.EXPORT_FIELDS.items():
        table = wh.read(f"exported_{source}")
        assert table.columns == ["export_id", "record_no", *names]
        assert {(r[0], source, r[1]): list(r)[2:] for r in table.collect()} == {k: v for k, v in expected.items() if k[1] == source}


def test_exported_tables_come_back(spark):
    errors = spark.createDataFrame([(7, "a.py", "lost: all\nof it", None, "léa", 3)], "error_id long, file string, message string, ts timestamp_ntz, username string, line int")
    body = blocklog.format_blocks("errors", errors).select(F.lit(1).alias("export_id"), "source", F.col("block").alias("body"))
    assert blocklog.restore_records(body).first()["cells"][:2] == ["7", "a.py"]


def test_amounts_with_extreme_exponents(spark):
    amounts = {"1e-999999999": 0, "1e-30000000": 0, "1e999999999": None, "0e999999999": 0, "-1e-99999999999999999999": 0, "1e99999999999999999999": None, "5e-3": "0.01", "4.9e-3": 0,
               "-0.5e-2": "-0.01", "1e15": 10**15, "9.99e15": 9990000000000000, "1e16": None, "0.00000000000000000001e20": 1, "100000000000000000000e-20": 1, "12,50": None, "1e3": 1000, "0.000": 0}
    found = spark.createDataFrame([(a,) for a in amounts], "a string").select("a", parse_money(F.col("a"))).collect()
    assert dict(map(tuple, found)) == {a: None if v is None else Decimal(v) for a, v in amounts.items()}
