"""Ready-to-run jobs over a folder of source tables.

Every job takes a SparkSession and the folder holding the raw parquet tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs whose purpose is to
write tables publish them under the session's warehouse folder (see
``session.warehouse_dir``) and return the written result.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .functions.decode import SERVICE_LEVELS
from .operators import context, impact, joins, labels, reports, tfidf, trends
from .operators.indexing import sequential_index
from .functions.model_math import log_factorial
from .llm.storage import written
from .model import fit as fitting
from .model import priors
from .model.features import request_features
from .model.forward import forward, summarise
from .model.layout import feature_names, load_encoders, read_layout
from .model.store import WEIGHT_SCHEMA
from .plans import analysis, failures, load
from .plans import model as model_plans
from .sources import blocklog
from .sources.ingest import TYPERS, kept
from .sources.readers import read_table, table_path
from .sources.store import Warehouse, new_run_id
from .session import configure
from .sources.tables import Sources, typed_table
from .streaming import jobs as stream_jobs

ALL_SOURCES = ["error_log", "request_log", "activity_log", "invoices", "expenses", "user_accounts"]


def _typed(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [typed_table(spark, root, n) for n in names]


# ----------------------------------------------------------------- load stage

def _ingest_one(spark: SparkSession, root: str, raw_name: str, typed_name: str) -> DataFrame:
    wh = Warehouse.for_source(spark, root)
    run = load.ingest(spark, root, [raw_name], wh)
    return load.read_typed(wh, typed_name, run)


def ingest_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Type the error log; rows with a bad date or line number go to the quarantine."""
    return _ingest_one(spark, root, "error_log", "errors")


def ingest_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Type the request log; rows with a bad date go to the quarantine."""
    return _ingest_one(spark, root, "request_log", "requests")


def ingest_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Type the whole activity log; rows with a bad date go to the quarantine."""
    return _ingest_one(spark, root, "activity_log", "activity")


def ingest_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Type invoices: decode services, convert totals to money, quarantine bad dates."""
    return _ingest_one(spark, root, "invoices", "invoices")


def ingest_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Type expenses: six analysed fields, money amounts, days; quarantine undated rows."""
    return _ingest_one(spark, root, "expenses", "expenses")


def ingest_user_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Type user accounts: compose names and addresses, normalise provinces."""
    return _ingest_one(spark, root, "user_accounts", "users")


def load_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Type and publish all six sources together; rows read, kept and quarantined per table."""
    wh = Warehouse.for_source(spark, root)
    run = load.ingest(spark, root, ALL_SOURCES, wh)
    return load.load_summary(wh, ALL_SOURCES, run)


def latest_activity(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """The n raw activity rows with the highest id, then typed (bad dates dropped)."""
    raw = read_table(spark, root, "activity_log").orderBy(F.col("activity_id").desc()).limit(n)
    return kept(TYPERS["activity_log"](raw))


# ------------------------------------------------------------------ user joins

def errors_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Each typed error with the profile of every account holding its username."""
    return joins.errors_with_users(*_typed(spark, root, "errors", "users"))


def requests_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Each typed request with the profile of every account holding its username."""
    return joins.requests_with_users(*_typed(spark, root, "requests", "users"))


def activity_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Each typed activity row with the profile of every account holding its username."""
    return joins.activity_with_users(*_typed(spark, root, "activity", "users"))


def invoices_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Each typed invoice row with the profile of every account holding its username."""
    return joins.invoices_with_users(*_typed(spark, root, "invoices", "users"))


# -------------------------------------------------------- same-second analysis

def _write_pairs(spark: SparkSession, root: str, name: str, pairs: DataFrame) -> DataFrame:
    wh = Warehouse.for_source(spark, root)
    return wh.read(name, wh.publish({name: pairs}))


def request_error_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (request, error) logged in the same second, written as a table."""
    return _write_pairs(spark, root, "request_error_pairs",
                        joins.request_error_pairs(*_typed(spark, root, "requests", "errors")))


def activity_error_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (activity, error) logged in the same second, written as a table."""
    return _write_pairs(spark, root, "activity_error_pairs",
                        joins.activity_error_pairs(*_typed(spark, root, "activity", "errors")))


def activity_invoice_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (activity, invoice row) in the same second, written as a table."""
    return _write_pairs(spark, root, "activity_invoice_pairs",
                        joins.activity_invoice_pairs(*_typed(spark, root, "activity", "invoices")))


def request_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Request/error pairs per shared second, from per-second counts."""
    return trends.pair_trend(*_typed(spark, root, "requests", "errors"))


def activity_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Activity/error pairs per shared second."""
    return trends.pair_trend(*_typed(spark, root, "activity", "errors"))


def activity_invoice_trend(spark: SparkSession, root: str) -> DataFrame:
    """Activity/invoice pairs per shared second (rows, not money)."""
    return trends.pair_trend(*_typed(spark, root, "activity", "invoices"))


def request_error_trend_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Request/error pairs per shared minute."""
    return trends.pair_trend(*_typed(spark, root, "requests", "errors"), grain="minute", key="minute")


def request_error_trend_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Request/error pairs per shared clock hour."""
    return trends.pair_trend(*_typed(spark, root, "requests", "errors"), grain="hour", key="hour_start")


def busiest_seconds(spark: SparkSession, root: str) -> DataFrame:
    """The 20 seconds with the most request/error pairs."""
    return trends.busiest_buckets(*_typed(spark, root, "requests", "errors"), n=20)


def _trend_means(spark: SparkSession, root: str) -> DataFrame:
    req, err, act, inv = _typed(spark, root, "requests", "errors", "activity", "invoices")
    return trends.trend_means(trends.pair_trend(req, err), trends.pair_trend(act, err), trends.pair_trend(act, inv))


def trend_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean pair count per shared second of the three trends."""
    return _trend_means(spark, root)


# --------------------------------------------------------------- impact tables

def invoice_service_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sum of invoice totals per service group."""
    return impact.invoice_service_impact(*_typed(spark, root, "invoices"))


def expense_category_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sum of expense amounts per category group."""
    return impact.expense_category_impact(*_typed(spark, root, "expenses"))


def access_activity_impact(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows per access level of the matching accounts."""
    return impact.access_activity_impact(*_typed(spark, root, "users", "activity"))


def access_error_impact(spark: SparkSession, root: str) -> DataFrame:
    """Activity/error same-second pairs per access level of the activity's user."""
    return impact.access_error_impact(*_typed(spark, root, "users", "activity", "errors"))


def service_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rows with one flag per listed service."""
    return impact.service_indicators(*_typed(spark, root, "invoices"), levels=SERVICE_LEVELS)


def service_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rows, total and mean per month and service group."""
    return impact.service_revenue_by_month(*_typed(spark, root, "invoices"))


# ---------------------------------------------------------------- error labels

def error_users(spark: SparkSession, root: str) -> DataFrame:
    """Usernames with at least one typed error."""
    return labels.error_users(*_typed(spark, root, "errors"))


def flag_error_users(spark: SparkSession, root: str) -> DataFrame:
    """Each request flagged 1 when its user ever had an error."""
    req, err = _typed(spark, root, "requests", "errors")
    return labels.flag_error_users(req, labels.error_users(err))


def daily_error_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each request labelled with the day's error count, the training label."""
    return labels.daily_error_labels(*_typed(spark, root, "requests", "errors"))


def request_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Each request's hour, error-user flag and daily error count."""
    return labels.request_training_table(*_typed(spark, root, "requests", "errors"))


# ---------------------------------------------------------------------- reports

def hourly_request_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and errors per request for each hour of day."""
    return reports.hourly_request_error_rates(*_typed(spark, root, "requests", "errors"))


def daily_request_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and errors per request for each calendar day, to follow drift."""
    return reports.daily_request_error_rates(*_typed(spark, root, "requests", "errors"))


def daily_operations_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors, activity, invoice rows and totals per day."""
    return reports.daily_operations_summary(*_typed(spark, root, "requests", "errors", "activity", "invoices"))


def user_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct account usernames numbered in code-point order."""
    users = typed_table(spark, root, "users")
    distinct = users.select("username").where(F.col("username").isNotNull()).distinct()
    return sequential_index(distinct, "username", "idx")


def user_error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per known username: requests, errors, activity rows and whether it had errors."""
    req, err, act = _typed(spark, root, "requests", "errors", "activity")
    return reports.user_error_profile(user_index(spark, root), req, err, act)


def approx_daily_error_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users with an error per day (1% relative sd)."""
    return reports.approx_daily_error_users(*_typed(spark, root, "errors"))


def error_context_snippets(spark: SparkSession, root: str) -> DataFrame:
    """Each typed error with up to eleven source lines around its line."""
    return context.error_context_snippets(typed_table(spark, root, "errors"),
                                          read_table(spark, root, "source_files"))


def error_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Errors and users per (file, line), with the code around it."""
    return context.error_hotspots(typed_table(spark, root, "errors"), read_table(spark, root, "source_files"))


# ------------------------------------------------------------------------ text

def tokenize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of each typed request."""
    return tfidf.tokenize_column(typed_table(spark, root, "requests"), "request_id", "text")


def tfidf_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary of the requests: term, index, document frequency and idf."""
    return tfidf.fit_vocabulary(tokenize_requests(spark, root), "request_id")


def tfidf_request_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights of each request's terms."""
    _, vectors = tfidf.fit_transform(tokenize_requests(spark, root), "request_id")
    return vectors.select("request_id", "term", "value")


def documents_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights of the shared documents, fitted on them."""
    tokens = tfidf.tokenize_column(read_table(spark, root, "documents"), "doc_id", "text")
    _, vectors = tfidf.fit_transform(tokens, "doc_id")
    return vectors.select("doc_id", "term", "value")


def user_onehot(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, idx, 1.0) for requests whose username is in the user index."""
    req = typed_table(spark, root, "requests")
    return req.select("request_id", "username").join(user_index(spark, root), "username", "inner").select(
        "request_id", "idx", F.lit(1.0).alias("value"))


# ------------------------------------------------------------------ block logs

def parse_block_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per field of every record in the text exports, written as a table."""
    wh = Warehouse.for_source(spark, root)
    return wh.read("parsed_logs", wh.publish({"parsed_logs": blocklog.parse_bodies(read_table(spark, root, "log_exports"))}))


def restore_exported_tables(spark: SparkSession, root: str) -> DataFrame:
    """The records of all text exports with their source's own fields; also written as one table for each source.

    Exports are parsed once; the tables ``exported_<source>`` are cut from the written records.
    """
    wh, run = Warehouse.for_source(spark, root), new_run_id()
    restored = wh.write("exported_records", blocklog.restore_records(read_table(spark, root, "log_exports")), run, ["source"])
    tables = {f"exported_{source}": blocklog.named_fields(restored, source) for source in blocklog.EXPORT_FIELDS}
    for name, table in tables.items():
        wh.write(name, table, run)
    wh.commit(run, ["exported_records", *tables])
    return restored.select("export_id", "source", "record_no", "cells")


def export_block_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every typed row as a labelled-line record, written as one text folder per source."""
    src = Sources(spark, root)
    blocks = blocklog.format_all({
        "errors": src.errors, "requests": src.requests, "activity": src.activity,
        "invoices": src.invoices, "expenses": src.expenses, "users": src.users,
    })
    wh = Warehouse.for_source(spark, root)
    written = wh.read("block_exports", wh.publish({"block_exports": blocks}))
    blocklog.write_blocks(written, f"{wh.root}/block_text")
    return written


# ---------------------------------------------------------------- the model

def _model_tables(spark: SparkSession, root: str):
    src = Sources(spark, root)
    return src.requests, src.errors, src.activity, src.invoices, src.users


def _saved_model(spark: SparkSession, root: str):
    return read_table(spark, root, "model_encoders"), read_table(spark, root, "model_weights")


def fit_model_encoders(spark: SparkSession, root: str) -> DataFrame:
    """Fit a new model's encoders and write them to the model folder."""
    enc = model_plans.fit_encoders(*_model_tables(spark, root))
    wh = Warehouse.for_source(spark, root)
    return wh.read("fitted_encoders", wh.publish({"fitted_encoders": enc}))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Sparse input vectors of every training request, with freshly fitted encoders."""
    req, err, act, inv, users = _model_tables(spark, root)
    # Several steps read these logs.  Typing them takes longer than those steps, so it is done once.
    # Rows are written whole: of narrower ones, a task would read many more at a time and need more memory.
    req, err, act = (written(log, "typed-log") for log in (req, err, act))
    enc = model_plans.fit_encoders(req, err, act, inv, users).checkpoint()
    layout = read_layout(enc)
    return request_features(req, enc, layout, labels.error_users(err))


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Sparse input vectors of incoming requests, with the saved encoders."""
    enc, _ = _saved_model(spark, root)
    ok = model_plans.scoring_inputs(read_table(spark, root, "incoming_requests")).where(F.col("status") == "ok")
    feats, _, _ = model_plans.score_features(spark, ok, enc, labels.error_users(typed_table(spark, root, "errors")))
    return feats


def cold_prior(spark: SparkSession, root: str) -> DataFrame:
    """First-fit prior: mean 0, sd 1 for every parameter of the fitted layout."""
    enc = model_plans.fit_encoders(*_model_tables(spark, root)).checkpoint()
    return priors.cold_prior(spark, read_layout(enc))


def warm_prior(spark: SparkSession, root: str) -> DataFrame:
    """Refit prior: saved point weights as means, matched by input name."""
    enc = model_plans.fit_encoders(*_model_tables(spark, root)).checkpoint()
    layout = read_layout(enc)
    _, saved = _saved_model(spark, root)
    return priors.warm_prior(priors.cold_prior(spark, layout), saved, feature_names(spark, enc, layout))


def _incoming_ok(spark: SparkSession, root: str) -> DataFrame:
    return model_plans.scoring_inputs(read_table(spark, root, "incoming_requests")).where(F.col("status") == "ok")


def expected_errors(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily errors of each incoming request under the saved point weights."""
    enc, weights = _saved_model(spark, root)
    ok = _incoming_ok(spark, root)
    feats, layout, names = model_plans.score_features(
        spark, ok, enc, labels.error_users(typed_table(spark, root, "errors")))
    return forward(ok, feats, weights.where(F.col("draw") == 0), names, layout).select("request_id", "eta", "rate")


def training_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Poisson log-likelihood of every request's daily label under the saved point weights."""
    enc, weights = _saved_model(spark, root)
    req, err = _typed(spark, root, "requests", "errors")
    return model_plans.loglik_under(spark, req, err, enc, weights)


def posterior_rates(spark: SparkSession, root: str) -> DataFrame:
    """Expected errors of each incoming request under every saved posterior draw."""
    enc, weights = _saved_model(spark, root)
    return model_plans.posterior_rates(spark, _incoming_ok(spark, root), enc, weights,
                                       labels.error_users(typed_table(spark, root, "errors")))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    enc, weights = _saved_model(spark, root)
    return model_plans.score_requests(spark, read_table(spark, root, "incoming_requests"), enc, weights,
                                      labels.error_users(typed_table(spark, root, "errors")))


def score_incoming_requests(spark: SparkSession, root: str) -> DataFrame:
    """Posterior mean, 90% interval and chance of an error for every incoming request.

    The scores are written as a table and failed requests are recorded once.
    """
    wh = Warehouse.for_source(spark, root)
    scores = wh.read("scores", wh.publish({"scores": _scores(spark, root)}))
    failures.record(spark, wh, scores)
    return scores


def record_scoring_failures(spark: SparkSession, root: str, run_at: datetime = failures.RUN_AT) -> DataFrame:
    """Append one error row of the time ``run_at`` per request that could not be scored, never twice."""
    wh = Warehouse.for_source(spark, root)
    return failures.record(spark, wh, model_plans.scoring_inputs(read_table(spark, root, "incoming_requests")), run_at)


def scoring_failure_feedback(spark: SparkSession, root: str, run_at: datetime = failures.RUN_AT) -> DataFrame:
    """Errors per day, as training reads them, once requests that cannot be scored are recorded as errors of the time ``run_at``."""
    record_scoring_failures(spark, root, run_at)
    errors = failures.with_failures(spark, Warehouse.for_source(spark, root), typed_table(spark, root, "errors"))
    return errors.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("errors"), F.count_if(F.col("error_id") < 0).alias("scoring_failures"))


def explain_request_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each incoming request's words, user and other inputs, with its expected errors as they are and without that input."""
    return model_plans.explain_requests(spark, read_table(spark, root, "incoming_requests"), *_saved_model(spark, root),
                                        labels.error_users(typed_table(spark, root, "errors")))


def backtest_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """The saved model's forecasts for all logged requests and the errors that occurred, day by day."""
    return model_plans.backtest(spark, *_typed(spark, root, "requests", "errors"), *_saved_model(spark, root))


def high_risk_requests(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n scored incoming requests most likely to come with errors.

    Ranked by p_error, then mean_rate, then request id.
    """
    scores = _scores(spark, root).where(F.col("status") == "ok")
    incoming = read_table(spark, root, "incoming_requests").select("request_id", "username", "request_text")
    order = [F.col("p_error").desc(), F.col("mean_rate").desc(), F.col("request_id").asc()]
    top = scores.join(incoming, "request_id").orderBy(*order).limit(n)
    # The window sees at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "request_id", "username", "request_text", "p_error", "mean_rate")


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the expected rate of incoming requests."""
    return reports.approx_quantiles(expected_errors(spark, root), "rate")


# ------------------------------------------------------------------- training

def _training_set(spark: SparkSession, root: str, before=None, recorded: bool = False):
    """Features and labels of the logged requests; ``recorded`` adds recorded scoring failures to the errors."""
    req, err, act, inv, users = _model_tables(spark, root)
    if recorded:
        err = failures.with_failures(spark, Warehouse.for_source(spark, root), err)
    if before is not None:
        req, err, act, inv = (t.where(F.col("ts") < F.lit(before)) for t in (req, err, act, inv))
    return model_plans.training_set(spark, req, err, act, inv, users)


def fit_posterior_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most probable weights under the cold prior, one row per parameter."""
    ts = _training_set(spark, root)
    theta, _, _, _ = fitting.fit_mode(spark, ts.packed, ts.layout, model_plans.cold(spark, ts))
    return model_plans.mode_table(spark, ts, theta)


def laplace_posterior_draws(spark: SparkSession, root: str, draws: int = model_plans.DEFAULT_DRAWS) -> DataFrame:
    """Posterior weight draws around the mode, from a last-layer Laplace approximation."""
    ts = _training_set(spark, root)
    weights, _ = model_plans.fit_model(spark, ts, model_plans.cold(spark, ts), draws=draws)
    return weights


def train_risk_model(spark: SparkSession, root: str, draws: int = model_plans.DEFAULT_DRAWS) -> DataFrame:
    """Fit the model on the typed logs and save encoders, point weights and draws together."""
    ts = _training_set(spark, root, recorded=True)
    weights, _ = model_plans.fit_model(spark, ts, model_plans.cold(spark, ts), draws=draws)
    wh = Warehouse.for_source(spark, root)
    return wh.read("model_weights", wh.publish({"model_encoders": ts.encoders, "model_weights": weights}))


def retrain_warm_start(spark: SparkSession, root: str, draws: int = model_plans.DEFAULT_DRAWS) -> DataFrame:
    """Refit from the saved model: grown vocabulary, warm prior, new model saved together."""
    saved_enc = load_encoders(spark, table_path(root, "model_encoders"))
    saved_weights = spark.read.schema(WEIGHT_SCHEMA).parquet(table_path(root, "model_weights"))
    # Read the saved prior once, before fitting.
    saved_weights = saved_weights.checkpoint()
    if saved_enc.limit(1).count() == 0 or saved_weights.limit(1).count() == 0:
        raise FileNotFoundError("the saved model is empty")
    ts = _training_set(spark, root, recorded=True)
    prior = model_plans.warm(spark, ts, saved_weights)
    weights, _ = model_plans.fit_model(spark, ts, prior, draws=draws)
    wh = Warehouse.for_source(spark, root)
    return wh.read("model_weights", wh.publish({"model_encoders": ts.encoders, "model_weights": weights}))


def evaluate_risk_model(spark: SparkSession, root: str, cut: str = "2025-04-01 00:00:00",
                        draws: int = model_plans.DEFAULT_DRAWS) -> DataFrame:
    """Train before ``cut``; Poisson log-likelihood of later requests vs a constant rate."""
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    req, err, act, inv, users = _model_tables(spark, root)
    ts = _training_set(spark, root, before=cut_ts)
    _, network = model_plans.fit_model(spark, ts, model_plans.cold(spark, ts), draws=draws)
    test = req.where(F.col("ts") >= cut_ts)
    test_labels = labels.daily_error_labels(test, err)
    feats, layout, _ = model_plans.score_features(spark, test, ts.encoders, labels.error_users(err.where(F.col("ts") < cut_ts)))
    mean_rate = summarise(test, feats, network, layout).select("request_id", F.col("mean_rate").alias("m"))
    m_train = ts.labels.agg(F.avg(F.col("daily_errors").cast("double")).alias("m_train"))
    y = F.col("daily_errors")
    lf = log_factorial(y)
    scored = test_labels.join(mean_rate, "request_id", "left").crossJoin(F.broadcast(m_train))
    n_train = ts.labels.agg(F.count(F.lit(1)).alias("n_train"))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(y * F.log("m_train") - F.col("m_train") - lf).alias("baseline_loglik"),
        F.avg(y * F.log("m") - F.col("m") - lf).alias("model_loglik"),
    ).crossJoin(n_train).select("n_train", "n_test", "baseline_loglik", "model_loglik")


# ------------------------------------------------------------ end-to-end runs

def correlation_report(spark: SparkSession, root: str) -> DataFrame:
    """The analysis stage as ten named figures; trend and impact tables are written."""
    return analysis.correlation_report(spark, Sources(spark, root), Warehouse.for_source(spark, root))


def full_risk_run(spark: SparkSession, root: str, draws: int = model_plans.DEFAULT_DRAWS) -> DataFrame:
    """Load, analyse, train, save, score incoming requests and record failures."""
    wh = Warehouse.for_source(spark, root)
    run = load.ingest(spark, root, ALL_SOURCES, wh)
    typed = {n: load.read_typed(wh, n, run) for n in ("errors", "requests", "activity", "invoices", "expenses", "users")}
    analysis.correlation_report(spark, analysis.Typed(typed), wh)
    ts = model_plans.training_set(spark, typed["requests"], failures.with_failures(spark, wh, typed["errors"]),
                                  typed["activity"], typed["invoices"], typed["users"])
    weights, network = model_plans.fit_model(spark, ts, model_plans.cold(spark, ts), draws=draws)
    model_run = wh.publish({"model_encoders": ts.encoders, "model_weights": weights})
    scores = model_plans.score_with(spark, read_table(spark, root, "incoming_requests"), wh.read("model_encoders", model_run),
                                    network, labels.error_users(typed["errors"]))
    out = wh.read("scores", wh.publish({"scores": scores}))
    failures.record(spark, wh, out)
    return out


# ------------------------------------------------------------------ streaming

def stream_ingest_error_log(spark: SparkSession, root: str) -> DataFrame:
    """The error log ingested as a stream, exactly once, resuming from its checkpoint."""
    return stream_jobs.ingest_error_log_stream(spark, root)


def stream_request_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-second request/error pair counts kept current from two streams."""
    return stream_jobs.request_error_trend_stream(spark, root)


def stream_activity_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-second activity/error pair counts kept current from two streams."""
    return stream_jobs.activity_error_trend_stream(spark, root)


def stream_daily_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Errors per calendar day kept current as errors arrive."""
    return stream_jobs.daily_error_counts_stream(spark, root)


def stream_error_users(spark: SparkSession, root: str) -> DataFrame:
    """First error time and error count per user, kept current."""
    return stream_jobs.error_users_stream(spark, root)


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Incoming requests scored as they arrive, each exactly once."""
    return stream_jobs.score_requests_stream(spark, root)


def _with_settings(fn):
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        configure(spark)
        return fn(spark, root, *args, **kwargs)

    return run


# Every public job applies the session settings it relies on (UTC, adaptive
# execution, dynamic partition overwrite) before building its plan.
for _name, _fn in list(globals().items()):
    if callable(_fn) and getattr(_fn, "__module__", None) == __name__ and not _name.startswith("_"):
        globals()[_name] = _with_settings(_fn)
