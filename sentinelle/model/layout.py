"""The model's feature layout and its encoders.

Features are numbered 0..D-1 with D = V + U + 4: the V vocabulary terms, then
the U known usernames, then four dense inputs.  Each feature also has a name,
(kind, name), so saved weights can be matched to a layout whose vocabulary has
grown.  The encoder table (kind, name, idx, value) stores terms with their idf,
users, and the two saved trend means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN = 10
DENSE = ("hour", "user_has_errors", "trend_act", "trend_req")
ENCODER_SCHEMA = "kind string, name string, idx int, value double"


@dataclass(frozen=True)
class Layout:
    """Sizes of the feature vector and the saved trend means."""

    n_terms: int
    n_users: int
    trend_act: float
    trend_req: float

    @property
    def n_features(self) -> int:
        return self.n_terms + self.n_users + len(DENSE)

    @property
    def n_params(self) -> int:
        return HIDDEN * self.n_features + 2 * HIDDEN + 1

    def dense_feature(self, name: str) -> int:
        return self.n_terms + self.n_users + DENSE.index(name)


def encoders_table(vocabulary: DataFrame, user_index: DataFrame, means: DataFrame) -> DataFrame:
    """Encoder rows: one per term (value idf), one per user (value null), two stats.

    ``means`` is the one-row trend_means output; a null mean is saved as 0.
    """
    terms = vocabulary.select(F.lit("term").alias("kind"), F.col("term").alias("name"), "idx",
                              F.col("idf").alias("value"))
    users = user_index.select(F.lit("user").alias("kind"), F.col("username").alias("name"), "idx",
                              F.lit(None).cast("double").alias("value"))
    stats = means.select(
        F.explode(F.array(
            F.struct(F.lit("trend_act_mean").alias("name"), F.lit(0).alias("idx"),
                     F.coalesce("activity_trend_mean", F.lit(0.0)).alias("value")),
            F.struct(F.lit("trend_req_mean").alias("name"), F.lit(1).alias("idx"),
                     F.coalesce("request_trend_mean", F.lit(0.0)).alias("value")),
        )).alias("s")
    ).select(F.lit("stat").alias("kind"), "s.name", F.col("s.idx").cast("int").alias("idx"), "s.value")
    return terms.unionByName(users).unionByName(stats)


def read_layout(encoders: DataFrame) -> Layout:
    """Collect the layout sizes and trend means: one small aggregate row."""
    row = encoders.agg(
        F.count(F.when(F.col("kind") == "term", 1)).alias("v"),
        F.count(F.when(F.col("kind") == "user", 1)).alias("u"),
        F.max(F.when((F.col("kind") == "stat") & (F.col("name") == "trend_act_mean"), F.col("value"))).alias("a"),
        F.max(F.when((F.col("kind") == "stat") & (F.col("name") == "trend_req_mean"), F.col("value"))).alias("r"),
    ).first()
    return Layout(int(row["v"]), int(row["u"]), float(row["a"] or 0.0), float(row["r"] or 0.0))


def feature_names(spark: SparkSession, encoders: DataFrame, layout: Layout) -> DataFrame:
    """(feature, kind, name) for every input of the layout."""
    terms = encoders.where(F.col("kind") == "term").select(F.col("idx").alias("feature"), "kind", "name")
    users = encoders.where(F.col("kind") == "user").select(
        (F.col("idx") + F.lit(layout.n_terms)).cast("int").alias("feature"), "kind", "name")
    dense = spark.createDataFrame(
        [(layout.dense_feature(n), "dense", n) for n in DENSE], "feature int, kind string, name string")
    return terms.unionByName(users).unionByName(dense)


def save_encoders(encoders: DataFrame, path: str) -> None:
    encoders.write.mode("overwrite").parquet(path)


def load_encoders(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved encoder table; a missing folder is an error."""
    try:
        return spark.read.schema(ENCODER_SCHEMA).parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved encoders at {path}") from exc
