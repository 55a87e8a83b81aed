"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(data_root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for table in ("error_log", "request_log", "activity_log", "invoices", "expenses", "user_accounts",
                  "source_files", "documents", "log_exports", "incoming_requests", "model_encoders",
                  "model_weights"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{table}.parquet')")
    return con.sql(sql).fetchall()


def assert_same_rows(spark_df, sql: str, data_root: str):
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck_rows = duck(data_root, sql)
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(spark_rows)} Spark rows vs {len(duck_rows)} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}")
