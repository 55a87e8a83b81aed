"""A folder of versioned tables that several tables can be published to at once.

Each publication writes its tables under a new run id, then appends one commit
row per table to a small commit log.  Readers take, per table, the newest run
found in the log, so a job stopped half way leaves the previous version in
place, and tables published together always come from the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_dir


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned tables under one folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str) -> "Warehouse":
        return cls(spark, warehouse_dir(spark, source_root))

    @property
    def _log(self) -> str:
        return f"{self.root}/commits"

    def path(self, name: str, run: str) -> str:
        return f"{self.root}/tables/{name}/run={run}"

    def publish(
        self,
        tables: dict[str, DataFrame],
        partition_by: dict[str, list[str]] | None = None,
        run: str | None = None,
    ) -> str:
        """Write every table, then commit them together; returns the run id."""
        run = run or new_run_id()
        partition_by = partition_by or {}
        for name, df in tables.items():
            self.write(name, df, run, partition_by.get(name))
        self.commit(run, list(tables))
        return run

    def write(self, name: str, df: DataFrame, run: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of an uncommitted run; returns it as written."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, run))
        return self.spark.read.parquet(self.path(name, run))

    def commit(self, run: str, names: list[str]) -> None:
        """Make the tables of ``run`` the current ones, all at once."""
        commit = self.spark.createDataFrame([(run, name) for name in names], "run string, table_name string")
        commit.coalesce(1).write.mode("append").parquet(self._log)

    def latest_run(self, name: str) -> str | None:
        log = read_if_written(self.spark, self._log)
        if log is None:
            return None
        row = log.filter(F.col("table_name") == name).agg(F.max("run").alias("run")).first()
        return row["run"] if row else None

    def exists(self, name: str) -> bool:
        return self.latest_run(name) is not None

    def read(self, name: str, run: str | None = None) -> DataFrame:
        """The newest committed version of ``name`` (or the version of ``run``)."""
        run = run or self.latest_run(name)
        if run is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.parquet(self.path(name, run))
