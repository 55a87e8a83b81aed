"""Pair counts per shared time bucket, computed from per-bucket counts.

A bucket with r rows on one side and e on the other holds r x e pairs.  Counting
each side first (with map-side partial aggregation) and joining the counts
never materialises the pairs, so a busy second costs one row, not r x e.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAINS = ("second", "minute", "hour", "day")


def bucket(ts: Column, grain: str = "second") -> Column:
    """Start of the ``grain`` bucket holding ``ts``, still without a time zone."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if grain == "second":
        return ts
    return F.date_trunc(grain, ts).cast("timestamp_ntz")


def side_counts(rows: DataFrame, grain: str, name: str, key: str = "ts") -> DataFrame:
    return rows.groupBy(bucket(F.col("ts"), grain).alias(key)).agg(F.count(F.lit(1)).alias(name))


def pair_trend(left: DataFrame, right: DataFrame, grain: str = "second", key: str = "ts",
               keep_sides: bool = False) -> DataFrame:
    """(bucket, pair_count) for buckets holding rows on both sides."""
    joined = side_counts(left, grain, "left_rows", key).join(side_counts(right, grain, "right_rows", key), key)
    out = joined.withColumn("pair_count", F.col("left_rows") * F.col("right_rows"))
    if keep_sides:
        return out
    return out.select(key, "pair_count")


def trend_means(request_trend: DataFrame, activity_trend: DataFrame, invoice_trend: DataFrame) -> DataFrame:
    """One row: the mean pair count of each trend over its buckets (null if empty)."""
    def mean(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.avg(F.col("pair_count").cast("double")).alias(name))

    return (
        mean(request_trend, "request_trend_mean")
        .crossJoin(mean(activity_trend, "activity_trend_mean"))
        .crossJoin(mean(invoice_trend, "activity_invoice_trend_mean"))
    )


def busiest_buckets(requests: DataFrame, errors: DataFrame, n: int = 20, grain: str = "second") -> DataFrame:
    """The ``n`` buckets with the most request/error pairs; ties go to the earlier bucket."""
    trend = pair_trend(requests, errors, grain, keep_sides=True)
    top = trend.orderBy(F.col("pair_count").desc(), F.col("ts").asc()).limit(n)
    # The window below sees at most n rows.
    rank = F.row_number().over(Window.orderBy(F.col("pair_count").desc(), F.col("ts").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "ts",
        F.col("left_rows").alias("requests"), F.col("right_rows").alias("errors"), "pair_count",
    )
