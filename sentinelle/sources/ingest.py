"""Typing of the six raw source tables.

Each ``type_*`` function turns a raw table into its typed form plus a
``reason`` column that is null for kept rows and names the failed rule for
quarantined ones.  ``split_outcome`` gives the two halves; jobs that write
both do it in one pass by partitioning the written table on the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import decode_service, join_words, normalize_province
from ..functions.parse import blank_to_null, parse_day, parse_day_time, parse_int, parse_money

REASON = "reason"
BAD_DATE = "bad date"
BAD_LINE = "bad line"

# Raw table name -> (typed table name, column giving the row identity).
SOURCES = {
    "error_log": ("errors", "error_id"),
    "request_log": ("requests", "request_id"),
    "activity_log": ("activity", "activity_id"),
    "invoices": ("invoices", "invoice_id"),
    "expenses": ("expenses", "expense_id"),
    "user_accounts": ("users", "user_id"),
}

TYPED_COLUMNS = {
    "errors": ["error_id", "file", "message", "ts", "username", "line"],
    "requests": ["request_id", "username", "text", "ts"],
    "activity": ["activity_id", "username", "activity", "ts", "ip"],
    "invoices": ["account_id", "invoice_id", "service", "ts", "total", "username"],
    "expenses": ["expense_id", "category", "description", "amount", "supplier", "spent_on"],
    "users": ["user_id", "username", "full_name", "email", "phone", "address", "province", "access_level"],
}


def _reason(*rules: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for failed, reason in reversed(rules):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out.alias(REASON)


def type_error_log(raw: DataFrame) -> DataFrame:
    ts = parse_day_time(F.col("logged_at"), "-")
    line = parse_int(F.col("line"))
    return raw.select(
        "error_id", "file", "message",
        ts.alias("ts"),
        blank_to_null(F.col("username")).alias("username"),
        line.alias("line"),
        _reason((ts.isNull(), BAD_DATE), (line.isNull(), BAD_LINE)),
    )


def type_request_log(raw: DataFrame, date_column: str = "requested_at") -> DataFrame:
    ts = parse_day_time(F.col(date_column), "-")
    return raw.select(
        "request_id",
        blank_to_null(F.col("username")).alias("username"),
        F.col("request_text").alias("text"),
        ts.alias("ts"),
        _reason((ts.isNull(), BAD_DATE)),
    )


def type_activity_log(raw: DataFrame) -> DataFrame:
    ts = parse_day_time(F.col("logged_at"), "/")
    return raw.select(
        "activity_id",
        blank_to_null(F.col("username")).alias("username"),
        "activity",
        ts.alias("ts"),
        "ip",
        _reason((ts.isNull(), BAD_DATE)),
    )


def type_invoices(raw: DataFrame) -> DataFrame:
    ts = parse_day_time(F.col("issued_at"), "/")
    return raw.select(
        "account_id",
        F.col("invoice_no").alias("invoice_id"),
        decode_service(F.col("service")).alias("service"),
        ts.alias("ts"),
        parse_money(F.col("total")).alias("total"),
        blank_to_null(F.col("username")).alias("username"),
        _reason((ts.isNull(), BAD_DATE)),
    )


def type_expenses(raw: DataFrame) -> DataFrame:
    day = parse_day(F.col("spent_on"))
    return raw.select(
        F.col("expense_no").alias("expense_id"),
        "category",
        "description",
        parse_money(F.col("amount")).alias("amount"),
        "supplier",
        day.alias("spent_on"),
        _reason((day.isNull(), BAD_DATE)),
    )


def type_user_accounts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user_id",
        blank_to_null(F.col("username")).alias("username"),
        join_words(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        "phone",
        join_words(F.col("street"), F.col("city"), F.col("postal_code")).alias("address"),
        normalize_province(F.col("province")).alias("province"),
        "access_level",
        F.lit(None).cast("string").alias(REASON),
    )


TYPERS = {
    "error_log": type_error_log,
    "request_log": type_request_log,
    "activity_log": type_activity_log,
    "invoices": type_invoices,
    "expenses": type_expenses,
    "user_accounts": type_user_accounts,
}


def kept(typed_with_reason: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the reason column."""
    return typed_with_reason.filter(F.col(REASON).isNull()).drop(REASON)


def quarantined(typed_with_reason: DataFrame, source: str) -> DataFrame:
    """Rejected rows as (source_table, row_id, reason)."""
    _, key = SOURCES[source]
    rows = typed_with_reason.filter(F.col(REASON).isNotNull())
    return rows.select(
        F.lit(source).alias("source_table"),
        F.col(key).cast("string").alias("row_id"),
        F.col(REASON).alias("reason"),
    )
