"""Known answers on the small hand-made tables."""

import math

import pytest

from sentinelle import jobs
from sentinelle.model.layout import read_layout
from sentinelle.model.features import request_features
from sentinelle.operators import labels
from sentinelle.plans import model as model_plans
from sentinelle.sources.schemas import RAW_SCHEMAS
from sentinelle.sources.tables import Sources

from .golden import write_golden


@pytest.fixture(scope="module")
def root(spark):
    return write_golden(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_error_with_bad_line_is_quarantined(spark, root):
    assert rows(jobs.ingest_error_log(spark, root), "error_id") == [(1,), (2,), (3,)]
    summary = {r["table_name"]: r for r in jobs.load_all_sources(spark, root).collect()}
    assert summary["error_log"]["rows_rejected"] == 1
    assert all(r["rows_read"] == r["rows_kept"] + r["rows_rejected"] for r in summary.values())


def test_provinces_and_hours(spark, root):
    users = jobs.ingest_user_accounts(spark, root)
    assert rows(users, "user_id", "province") == [(1, "QC"), (2, "QC"), (3, "ON"), (4, "Alberta")]
    table = jobs.request_training_table(spark, root)
    assert rows(table, "request_id", "hour", "user_has_errors", "daily_errors") == [
        (1, 9, 1, 2), (2, 9, 0, 2), (3, 23, 0, 1), (4, 0, 0, 0)]


def test_user_joins(spark, root):
    assert jobs.errors_with_users(spark, root).count() == 2
    assert jobs.requests_with_users(spark, root).count() == 3
    assert jobs.activity_with_users(spark, root).count() == 3
    assert jobs.invoices_with_users(spark, root).count() == 3


def test_trends_and_means(spark, root):
    trend = rows(jobs.request_error_trend(spark, root), "pair_count")
    assert trend == [(1,), (4,)]
    assert jobs.request_error_pairs(spark, root).count() == 5
    assert rows(jobs.activity_error_trend(spark, root), "pair_count") == [(2,)]
    assert rows(jobs.activity_invoice_trend(spark, root), "pair_count") == [(1,)]
    means = jobs.trend_means(spark, root).first()
    assert means["request_trend_mean"] == 2.5
    assert means["activity_trend_mean"] == 2.0


def test_impacts(spark, root):
    inv = {r["service"]: (r["mean_total"], float(r["sum_total"])) for r in jobs.invoice_service_impact(spark, root).collect()}
    assert inv == {"Web Design": (75.0, 150.0), "Hébergement Web": (None, 0.0), "other": (10.0, 10.0)}
    exp = {r["category"]: (r["mean_amount"], float(r["sum_amount"])) for r in jobs.expense_category_impact(spark, root).collect()}
    assert exp == {"Services": (30.0, 30.0), "other": (10.0, 20.0)}
    acc = {r["access_level"]: r["n"] for r in jobs.access_activity_impact(spark, root).collect()}
    assert acc == {"admin": 2, "Membre": 1, "membre": 0, "other": 0}


def test_snippets(spark, root):
    snips = {r["error_id"]: r["snippet"] for r in jobs.error_context_snippets(spark, root).collect()}
    assert snips[1] == "\n".join(f"code line {i}" for i in range(1, 9))
    assert snips[2] == "\n".join(f"code line {i}" for i in range(13, 21))
    assert snips[3] == ""


def test_tfidf(spark, root):
    vocab = {r["term"]: (r["idx"], round(r["idf"], 6)) for r in jobs.tfidf_vocabulary(spark, root).collect()}
    assert vocab == {"accès": (0, 1.510826), "aux": (1, 1.916291), "factures": (2, 1.510826), "membres": (3, 1.916291)}
    vec = {(r["request_id"], r["term"]): round(r["value"], 6) for r in jobs.tfidf_request_vectors(spark, root).collect()}
    assert vec == {(1, "accès"): 0.486934, (1, "aux"): 0.617614, (1, "membres"): 0.617614,
                   (2, "accès"): 0.894427, (2, "factures"): 0.447214, (4, "factures"): 1.0}


def test_training_features_type_the_logs_once(spark):
    root = write_golden(spark)
    # Made-up odd requests: a repeated id, no user and no text, no valid date.
    odd = [(4, "ghost", "factures", "03-03-2024 07:00:00"), (5, None, None, "03-03-2024 05:00:00"), (6, "bob", "accès", "soon")]
    spark.createDataFrame(odd, RAW_SCHEMAS["request_log"]).write.mode("append").parquet(f"{root}/request_log.parquet")
    found = jobs.training_features(spark, root)
    assert not [f for f in found.inputFiles() if f"{root}/" in f]

    src = Sources(spark, root)
    enc = model_plans.fit_encoders(src.requests, src.errors, src.activity, src.invoices, src.users)
    expected = request_features(src.requests, enc, read_layout(enc), labels.error_users(src.errors))

    def values(df):
        return sorted((r["request_id"], r["feature"], round(r["value"], 9)) for r in df.collect())

    assert values(found) == values(expected)
    assert [v for i, _, v in values(found) if i == 5] == [5.0, 2.0, 2.5]


def test_project_positions_picks_by_position(spark):
    from sentinelle.sources.readers import project_positions

    df = spark.createDataFrame([(1, "a", "b")], "c0 long, c1 string, c2 string")
    assert project_positions(df, {2: "text", 0: "id"}).collect()[0].asDict() == {"id": 1, "text": "b"}
