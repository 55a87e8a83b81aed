"""Training and scoring plans of the risk model.

Training builds the encoders (vocabulary, user index, trend means) and sparse
features of every typed request, packs them per request, checkpoints them once
and reuses them for every optimiser step.  Scoring joins a table of requests of
any size to the saved encoder and weight tables; it never reads training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import fit as fitting
from ..model import laplace
from ..model.features import request_features
from ..model.forward import Network, forward, poisson_loglik, saved_network, summarise, summarise_draws, without_each_input
from ..model.layout import Layout, encoders_table, feature_names, read_layout
from ..model.priors import cold_prior, warm_prior
from ..model.store import fitted_network, parameter_rows, weight_table
from ..operators import labels, tfidf, trends
from ..operators.indexing import sequential_index
from ..sources.ingest import REASON, type_request_log

DEFAULT_DRAWS = 200
SERVICE_ACCOUNT = "service.scoring"
SCORING_JOB = "sentinelle.score_requests"


def fit_encoders(requests: DataFrame, errors: DataFrame, activity: DataFrame, invoices: DataFrame,
                 users: DataFrame) -> DataFrame:
    """Encoder table of a new model: vocabulary with idf, user index, trend means."""
    vocab = tfidf.fit_vocabulary(tfidf.tokenize_column(requests, "request_id", "text"), "request_id")
    distinct_users = users.select("username").where(F.col("username").isNotNull()).distinct()
    user_index = sequential_index(distinct_users, "username", "idx")
    means = trends.trend_means(
        trends.pair_trend(requests, errors), trends.pair_trend(activity, errors),
        trends.pair_trend(activity, invoices))
    return encoders_table(vocab, user_index, means)


@dataclass
class TrainingSet:
    encoders: DataFrame
    layout: Layout
    names: DataFrame
    features: DataFrame
    labels: DataFrame
    packed: DataFrame


def training_set(spark: SparkSession, requests: DataFrame, errors: DataFrame, activity: DataFrame,
                 invoices: DataFrame, users: DataFrame, encoders: DataFrame | None = None) -> TrainingSet:
    """Encoders, features and labels of the training requests, packed and checkpointed once."""
    if encoders is None:
        encoders = fit_encoders(requests, errors, activity, invoices, users)
    encoders = encoders.checkpoint()
    layout = read_layout(encoders)
    names = feature_names(spark, encoders, layout)
    feats = request_features(requests, encoders, layout, labels.error_users(errors))
    day_labels = labels.daily_error_labels(requests, errors)
    # Checkpointed to cut the feature lineage, then kept in memory for the
    # optimiser, which reads it once per evaluation.
    packed = fitting.pack_training(feats, day_labels).checkpoint().persist()
    return TrainingSet(encoders, layout, names, feats, day_labels, packed)


def scoring_inputs(incoming: DataFrame, date_column: str = "submitted_at") -> DataFrame:
    """Incoming requests typed like the request log, with a status per row."""
    typed = type_request_log(incoming, date_column)
    return typed.select(
        "request_id", "username", "text", "ts",
        F.when(F.col(REASON).isNull(), F.lit("ok")).otherwise(F.lit("bad_date")).alias("status"),
    )


def score_features(spark: SparkSession, requests_ok: DataFrame, encoders: DataFrame, error_users: DataFrame):
    layout = read_layout(encoders)
    names = feature_names(spark, encoders, layout)
    return request_features(requests_ok, encoders, layout, error_users), layout, names


def posterior_rates(spark: SparkSession, requests_ok: DataFrame, encoders: DataFrame, weights: DataFrame,
                    error_users: DataFrame) -> DataFrame:
    """(request_id, draw, rate) under every posterior draw (draw > 0)."""
    feats, layout, names = score_features(spark, requests_ok, encoders, error_users)
    posterior = weights.where(F.col("draw") > 0)
    return forward(requests_ok, feats, posterior, names, layout).select("request_id", "draw", "rate")


def score_requests(spark: SparkSession, incoming: DataFrame, encoders: DataFrame, weights: DataFrame,
                   error_users: DataFrame) -> DataFrame:
    """(request_id, status, mean_rate, p05, p95, p_error) for every incoming row."""
    names = feature_names(spark, encoders, read_layout(encoders))
    return score_with(spark, incoming, encoders, saved_network(weights.where(F.col("draw") > 0), names), error_users)


def score_with(spark: SparkSession, incoming: DataFrame, encoders: DataFrame, network: Network, error_users: DataFrame) -> DataFrame:
    """``score_requests`` with the draws of a network that fits ``encoders``."""
    typed = scoring_inputs(incoming)
    ok = typed.where(F.col("status") == "ok")
    feats, layout, _ = score_features(spark, ok, encoders, error_users)
    summary = summarise(ok, feats, network, layout)
    return typed.select("request_id", "status").join(summary, "request_id", "left").select(
        "request_id", "status", "mean_rate", "p05", "p95", "p_error")


def explain_requests(spark: SparkSession, incoming: DataFrame, encoders: DataFrame, weights: DataFrame,
                     error_users: DataFrame) -> DataFrame:
    """(request_id, kind, name, value, rate, rate_without): what each input does to a request's expected errors."""
    ok = scoring_inputs(incoming).where(F.col("status") == "ok")
    feats, _, names = score_features(spark, ok, encoders, error_users)
    return without_each_input(feats, weights.where(F.col("draw") == 0), names)


def backtest(spark: SparkSession, requests: DataFrame, errors: DataFrame, encoders: DataFrame, weights: DataFrame) -> DataFrame:
    """(day, requests, daily_errors, forecast_errors, forecast_p_error): forecasts for logged requests beside the day's errors."""
    feats, layout, names = score_features(spark, requests, encoders, labels.error_users(errors))
    scores = summarise_draws(requests, feats, weights.where(F.col("draw") > 0), names, layout)
    days = requests.select("request_id", F.to_date("ts").alias("day")).join(scores, "request_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("mean_rate").alias("forecast_errors"), F.avg("p_error").alias("forecast_p_error"))
    happened = errors.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("daily_errors"))
    return days.join(happened, "day", "left").select(
        "day", "requests", F.coalesce("daily_errors", F.lit(0)).cast("long").alias("daily_errors"), "forecast_errors", "forecast_p_error")


def failure_rows(scores: DataFrame, run_ts, service_account: str = SERVICE_ACCOUNT,
                 job_name: str = SCORING_JOB) -> DataFrame:
    """One error-log row per request that could not be scored."""
    failed = scores.where(F.col("status") != "ok").dropDuplicates(["request_id"])
    return failed.select(
        "request_id",
        F.lit(service_account).alias("username"),
        F.concat(F.lit("scoring failed: "), F.col("status"), F.lit(" request "),
                 F.col("request_id").cast("string")).alias("message"),
        F.lit(job_name).alias("file"),
        F.lit(0).cast("int").alias("line"),
        F.lit(run_ts).cast("timestamp_ntz").alias("ts"),
    )


def fit_model(spark: SparkSession, ts: TrainingSet, prior: DataFrame, draws: int = DEFAULT_DRAWS,
              seed: int = 0):
    """Posterior mode plus ``draws`` last-layer Laplace draws, as a weight table and as a network for scoring."""
    theta, *_ = fitting.fit_mode(spark, ts.packed, ts.layout, prior)
    _, prior_sd = fitting.prior_vectors(prior, ts.layout)
    precision = laplace.last_layer_precision(spark, ts.packed, ts.layout, theta, prior_sd)
    samples = laplace.sample_last_layer(theta, precision, draws, seed + 1)
    weights = weight_table(spark, theta, samples, ts.layout, ts.names)
    return weights, fitted_network(spark, theta, samples, ts.layout)


def mode_table(spark: SparkSession, ts: TrainingSet, theta: np.ndarray) -> DataFrame:
    return parameter_rows(spark, theta, ts.layout, ts.names).select("param", "unit", "feature", "value")


def cold(spark: SparkSession, ts: TrainingSet) -> DataFrame:
    return cold_prior(spark, ts.layout)


def warm(spark: SparkSession, ts: TrainingSet, saved_weights: DataFrame) -> DataFrame:
    return warm_prior(cold_prior(spark, ts.layout), saved_weights, ts.names)


def loglik_under(spark: SparkSession, requests: DataFrame, errors: DataFrame, encoders: DataFrame,
                 weights: DataFrame) -> DataFrame:
    """(n, loglik) of the daily labels of ``requests`` under draw 0 of ``weights``."""
    feats, layout, names = score_features(spark, requests, encoders, labels.error_users(errors))
    rates = forward(requests, feats, weights.where(F.col("draw") == 0), names, layout)
    return poisson_loglik(rates, labels.daily_error_labels(requests, errors))
