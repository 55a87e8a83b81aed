"""Lazy typed views of the source tables stored under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .ingest import TYPERS, kept
from .readers import read_table

# Typed table name -> raw table it is typed from.
RAW_OF = {
    "errors": "error_log",
    "requests": "request_log",
    "activity": "activity_log",
    "invoices": "invoices",
    "expenses": "expenses",
    "users": "user_accounts",
}


def typed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The kept rows of one typed source table, computed lazily from the raw table."""
    raw_name = RAW_OF[name]
    return kept(TYPERS[raw_name](read_table(spark, root, raw_name)))


class Sources:
    """Typed tables of one source folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_OF:
            return typed_table(self.spark, self.root, name)
        raise AttributeError(name)
