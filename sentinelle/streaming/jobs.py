"""Streaming versions of the ingest, label, trend and scoring jobs.

Each job reads its source tables as file streams with declared schemas, applies
the batch rules to every micro-batch and keeps its output under
``<warehouse>/streams/<job>``, with the stream checkpoint beside it.  Calling a
job again resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels
from ..plans import failures
from ..plans import model as model_plans
from ..sources.ingest import TYPERS, kept, quarantined, type_error_log, type_request_log
from ..sources.readers import read_table
from ..sources.schemas import RAW_SCHEMAS
from ..sources.store import Warehouse
from ..sources.tables import typed_table
from .core import read_batches, read_stream, run_to_end, write_batch


def _folder(spark: SparkSession, root: str, job: str) -> tuple[Warehouse, str]:
    wh = Warehouse.for_source(spark, root)
    return wh, f"{wh.root}/streams/{job}"


def ingest_error_log_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Typed error rows appended per micro-batch; rejects go to the stream's quarantine."""
    _, folder = _folder(spark, root, "error_log")
    stream = read_stream(spark, root, "error_log", RAW_SCHEMAS["error_log"], max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_error_log(batch).persist()
        write_batch(kept(typed), batch_id, f"{folder}/errors")
        write_batch(quarantined(typed, "error_log"), batch_id, f"{folder}/quarantine")
        typed.unpersist()

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/errors",
                        "error_id long, file string, message string, ts timestamp_ntz, username string, line int")


def _typed_errors(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    stream = read_stream(spark, root, "error_log", RAW_SCHEMAS["error_log"], max_files)
    return kept(type_error_log(stream))


def daily_error_counts_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(day, errors) kept current as errors arrive; late rows count on their own day."""
    _, folder = _folder(spark, root, "daily_error_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(labels.daily_error_counts(batch), batch_id, f"{folder}/partials")

    run_to_end(_typed_errors(spark, root, max_files), handle, f"{folder}/checkpoint")
    partials = read_batches(spark, f"{folder}/partials", "day date, errors long")
    return partials.groupBy("day").agg(F.sum("errors").cast("long").alias("errors"))


def error_users_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(username, first_error_ts, error_count) per user with errors, kept current."""
    _, folder = _folder(spark, root, "error_users")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.where(F.col("username").isNotNull()).groupBy("username").agg(
            F.min("ts").alias("first_error_ts"), F.count(F.lit(1)).alias("error_count"))
        write_batch(part, batch_id, f"{folder}/partials")

    run_to_end(_typed_errors(spark, root, max_files), handle, f"{folder}/checkpoint")
    partials = read_batches(spark, f"{folder}/partials",
                            "username string, first_error_ts timestamp_ntz, error_count long")
    return partials.groupBy("username").agg(
        F.min("first_error_ts").alias("first_error_ts"), F.sum("error_count").cast("long").alias("error_count"))


def _error_trend_stream(spark: SparkSession, root: str, job: str, rows: DataFrame, max_files: int | None) -> DataFrame:
    """(ts, pair_count) of ``rows`` and the errors; per-second side counts are merged, never pairs."""
    _, folder = _folder(spark, root, job)
    err = _typed_errors(spark, root, max_files)
    marks = rows.select("ts", F.lit(1).alias("r"), F.lit(0).alias("e")).unionByName(
        err.select("ts", F.lit(0).alias("r"), F.lit(1).alias("e")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("ts").agg(F.sum("r").alias("r"), F.sum("e").alias("e")), batch_id,
                    f"{folder}/partials")

    run_to_end(marks, handle, f"{folder}/checkpoint")
    partials = read_batches(spark, f"{folder}/partials", "ts timestamp_ntz, r long, e long")
    sides = partials.groupBy("ts").agg(F.sum("r").alias("r"), F.sum("e").alias("e"))
    return sides.where((F.col("r") > 0) & (F.col("e") > 0)).select(
        "ts", (F.col("r") * F.col("e")).cast("long").alias("pair_count"))


def request_error_trend_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Request/error pairs per shared second, from two streams."""
    requests = kept(type_request_log(read_stream(spark, root, "request_log", RAW_SCHEMAS["request_log"], max_files)))
    return _error_trend_stream(spark, root, "request_error_trend", requests, max_files)


def activity_error_trend_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Activity/error pairs per shared second, from two streams."""
    activity = kept(TYPERS["activity_log"](read_stream(spark, root, "activity_log", RAW_SCHEMAS["activity_log"], max_files)))
    return _error_trend_stream(spark, root, "activity_error_trend", activity, max_files)


def score_requests_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Score incoming requests as they arrive; each score is written once, failures once.

    The saved model tables and the error users are read once at start and kept
    fixed for the life of the stream.
    """
    wh, folder = _folder(spark, root, "score_requests")
    encoders = read_table(spark, root, "model_encoders").checkpoint()
    weights = read_table(spark, root, "model_weights").checkpoint()
    users = labels.error_users(typed_table(spark, root, "errors")).checkpoint()
    stream = read_stream(spark, root, "incoming_requests", RAW_SCHEMAS["incoming_requests"], max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scores = model_plans.score_requests(spark, batch, encoders, weights, users)
        write_batch(scores, batch_id, f"{folder}/scores")
        written = spark.read.parquet(f"{folder}/scores").where(F.col("batch_id") == batch_id).drop("batch_id")
        failures.record(spark, wh, written)

    run_to_end(stream, handle, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/scores",
                        "request_id long, status string, mean_rate double, p05 double, p95 double, p_error double")

