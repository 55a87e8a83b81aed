"""The session's settings, and intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir, configure


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and let Python workers import the library from where this process has it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return configure(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under the shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the written files, so they neither compute it again
    nor depend on the executors that made it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
