"""Declared schemas of the raw source tables, as the operational database exports them."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "user_accounts": _schema(
        ("user_id", L), ("first_name", S), ("last_name", S), ("email", S), ("username", S),
        ("created_at", TS), ("last_login", TS), ("language", S), ("status", S), ("phone", S),
        ("street", S), ("city", S), ("province", S), ("postal_code", S), ("access_level", S),
    ),
    "request_log": _schema(
        ("request_id", L), ("username", S), ("request_text", S), ("requested_at", S),
    ),
    "error_log": _schema(
        ("error_id", L), ("file", S), ("message", S), ("logged_at", S), ("username", S), ("line", S),
    ),
    "activity_log": _schema(
        ("activity_id", L), ("username", S), ("activity", S), ("logged_at", S), ("ip", S),
    ),
    "invoices": _schema(
        ("account_id", L), ("invoice_no", S), ("service", S), ("issued_at", S), ("total", S), ("username", S),
    ),
    "expenses": _schema(
        ("employee_id", L), ("expense_no", S), ("category", S), ("description", S), ("tax_gst", S),
        ("tax_qst", S), ("amount", S), ("supplier", S), ("payment_method", S), ("receipt_ref", S),
        ("approved_by", L), ("notes", S), ("spent_on", S),
    ),
    "log_exports": _schema(
        ("export_id", L), ("source", S), ("exported_at", TS), ("body", S),
    ),
    "incoming_requests": _schema(
        ("request_id", L), ("username", S), ("request_text", S), ("submitted_at", S),
    ),
    "source_files": _schema(("path", S), ("content", S)),
    "model_encoders": _schema(("kind", S), ("name", S), ("idx", I), ("value", D)),
    "model_weights": _schema(
        ("draw", I), ("param", S), ("unit", I), ("kind", S), ("name", S), ("value", D),
    ),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L),
    ),
}
