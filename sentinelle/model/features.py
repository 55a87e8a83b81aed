"""Sparse model inputs: (request_id, feature, value) rows for non-zero entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.tfidf import tfidf_vectors, tokenize_column
from .layout import Layout

FEATURE_SCHEMA = "request_id long, feature int, value double"


def request_features(
    requests: DataFrame, encoders: DataFrame, layout: Layout, error_users: DataFrame
) -> DataFrame:
    """Feature rows for typed requests (request_id, username, text, ts).

    Text weights use the saved terms only; the user one-hot uses the saved user
    index (unknown users have no entry); then hour, the error-user flag and the
    two saved trend means.  Zero entries are left out.
    """
    v, u = layout.n_terms, layout.n_users
    vocab = encoders.where(F.col("kind") == "term").select(
        F.col("name").alias("term"), "idx", F.col("value").alias("idf"))
    users = encoders.where(F.col("kind") == "user").select(F.col("name").alias("username"), "idx")

    text = tfidf_vectors(tokenize_column(requests, "request_id", "text"), vocab, "request_id").select(
        "request_id", F.col("idx").cast("int").alias("feature"), "value")
    onehot = requests.select("request_id", "username").join(users, "username", "inner").select(
        "request_id", (F.col("idx") + F.lit(v)).cast("int").alias("feature"), F.lit(1.0).alias("value"))
    flagged = requests.select("request_id", "username").join(
        error_users.select("username"), "username", "left_semi")
    flag = flagged.select("request_id", F.lit(v + u + 1).alias("feature"), F.lit(1.0).alias("value"))

    dense = [F.struct(F.lit(v + u).alias("feature"), F.hour("ts").cast("double").alias("value"))]
    for offset, mean in ((2, layout.trend_act), (3, layout.trend_req)):
        if mean != 0.0:
            dense.append(F.struct(F.lit(v + u + offset).alias("feature"), F.lit(float(mean)).alias("value")))
    hour_and_means = requests.select("request_id", F.explode(F.array(*dense)).alias("d")).select(
        "request_id", F.col("d.feature").cast("int").alias("feature"), "d.value")

    return (
        text.unionByName(onehot).unionByName(flag).unionByName(hour_and_means)
        .where(F.col("value") != 0.0)
    )
