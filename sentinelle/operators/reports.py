"""Dashboard reports over the typed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_request_error_rates(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """24 rows: requests, errors and errors per request per hour of day."""
    marks = requests.select(F.hour("ts").alias("hour"), F.lit(1).alias("r"), F.lit(0).alias("e")).unionByName(
        errors.select(F.hour("ts").alias("hour"), F.lit(0).alias("r"), F.lit(1).alias("e"))
    )
    counts = marks.groupBy("hour").agg(F.sum("r").alias("requests"), F.sum("e").alias("errors"))
    hours = requests.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(F.broadcast(counts), "hour", "left").select(
        "hour",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
    )
    return out.withColumn(
        "errors_per_request", F.when(F.col("requests") > 0, F.col("errors") / F.col("requests"))
    )


def daily_request_error_rates(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Per calendar day with a request or an error: requests, errors and errors per request."""
    marks = requests.select(F.to_date("ts").alias("day"), F.lit(1).alias("r"), F.lit(0).alias("e")).unionByName(
        errors.select(F.to_date("ts").alias("day"), F.lit(0).alias("r"), F.lit(1).alias("e")))
    counts = marks.groupBy("day").agg(F.sum("r").cast("long").alias("requests"), F.sum("e").cast("long").alias("errors"))
    return counts.withColumn(
        "errors_per_request", F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")))


def daily_operations_summary(
    requests: DataFrame, errors: DataFrame, activity: DataFrame, invoices: DataFrame
) -> DataFrame:
    """One row per day with requests, errors, activity rows, invoice rows and invoice total.

    The four logs are projected to one shape and aggregated together, so the
    whole report is one shuffle with map-side partial sums.
    """
    zero = F.lit(0).cast("decimal(18,2)")

    def marks(df: DataFrame, slot: int, amount=None) -> DataFrame:
        flags = [F.lit(1 if i == slot else 0).alias(n) for i, n in enumerate(("r", "e", "a", "i"))]
        money = (F.coalesce(F.col(amount), zero) if amount else zero).alias("amount")
        return df.select(F.to_date("ts").alias("day"), *flags, money)

    rows = (
        marks(requests, 0).unionByName(marks(errors, 1)).unionByName(marks(activity, 2))
        .unionByName(marks(invoices, 3, "total"))
    )
    return rows.groupBy("day").agg(
        F.sum("r").cast("long").alias("requests"),
        F.sum("e").cast("long").alias("errors"),
        F.sum("a").cast("long").alias("activities"),
        F.sum("i").cast("long").alias("invoice_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("invoice_total"),
    )


def user_error_profile(
    user_index: DataFrame, requests: DataFrame, errors: DataFrame, activity: DataFrame
) -> DataFrame:
    """Per known username: request, error and activity rows, and whether it had errors."""
    def marks(df: DataFrame, slot: int) -> DataFrame:
        flags = [F.lit(1 if i == slot else 0).alias(n) for i, n in enumerate(("r", "e", "a"))]
        return df.where(F.col("username").isNotNull()).select("username", *flags)

    counts = (
        marks(requests, 0).unionByName(marks(errors, 1)).unionByName(marks(activity, 2))
        .groupBy("username").agg(F.sum("r").alias("r"), F.sum("e").alias("e"), F.sum("a").alias("a"))
    )
    out = user_index.select("username").join(counts, "username", "left").select(
        "username",
        F.coalesce("r", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("e", F.lit(0)).cast("long").alias("errors"),
        F.coalesce("a", F.lit(0)).cast("long").alias("activities"),
    )
    return out.withColumn("has_errors", F.col("errors") > 0)


def approx_daily_error_users(errors: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """(day, users_estimate): HyperLogLog++ distinct users with an error per day.

    The sketch's relative standard deviation is ``relative_sd``; per-day sketches
    are merged across partitions, so no task sees all of a day's rows.
    """
    return (
        errors.where(F.col("username").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.approx_count_distinct("username", relative_sd).cast("long").alias("users_estimate"))
    )


def approx_quantiles(values: DataFrame, column: str, probabilities=(0.05, 0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """One row: n and approximate quantiles, rank error at most n / accuracy."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return values.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
