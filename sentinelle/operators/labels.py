"""Error users, the error flag, daily error labels and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_users(errors: DataFrame) -> DataFrame:
    """Distinct non-null usernames with at least one error (exact, case-sensitive)."""
    return errors.select("username").where(F.col("username").isNotNull()).distinct()


def flag_error_users(requests: DataFrame, users_with_errors: DataFrame) -> DataFrame:
    """(request_id, user_has_errors): 1 when the request's user ever had an error.

    A left join against the distinct error users keeps every request exactly once.
    """
    flagged = users_with_errors.select("username", F.lit(1).alias("user_has_errors"))
    return (
        requests.select("request_id", "username")
        .join(flagged, "username", "left")
        .select("request_id", F.coalesce("user_has_errors", F.lit(0)).cast("int").alias("user_has_errors"))
    )


def daily_error_counts(errors: DataFrame) -> DataFrame:
    """(day, errors): typed error rows per calendar day, all users."""
    return errors.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("errors"))


def daily_error_labels(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """(request_id, day, daily_errors) for every request; 0 on days without errors.

    The per-day table has one row per calendar day of the history, a bound set by
    the time span and not by the data volume, so it is broadcast.
    """
    days = daily_error_counts(errors)
    return (
        requests.select("request_id", F.to_date("ts").alias("day"))
        .join(F.broadcast(days), "day", "left")
        .select("request_id", "day", F.coalesce("errors", F.lit(0)).cast("long").alias("daily_errors"))
    )


def request_training_table(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """(request_id, hour, user_has_errors, daily_errors) for every typed request."""
    days = daily_error_counts(errors)
    flagged = error_users(errors).select("username", F.lit(1).alias("flag"))
    return (
        requests.select("request_id", "username", "ts")
        .join(flagged, "username", "left")
        .join(F.broadcast(days), F.to_date("ts") == days["day"], "left")
        .select(
            "request_id",
            F.hour("ts").cast("int").alias("hour"),
            F.coalesce("flag", F.lit(0)).cast("int").alias("user_has_errors"),
            F.coalesce("errors", F.lit(0)).cast("long").alias("daily_errors"),
        )
    )
