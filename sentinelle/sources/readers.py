"""Readers for the raw source tables: parquet folders or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table stored as parquet under ``root`` with its declared schema.

    The declared schema is applied by name, so column pruning and filter
    pushdown still reach the parquet scan.
    """
    schema = RAW_SCHEMAS[name]
    return spread(spark.read.schema(schema).parquet(table_path(root, name)))


def spread(df: DataFrame) -> DataFrame:
    """Give a small table that lies in one file one partition per core.

    Such a file often has a single row group, which one task would type and
    tokenise alone.  Tables of several files pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores and len(df.inputFiles()) == 1:
        return df.repartition(cores)
    return df


def project_positions(df: DataFrame, names: dict[int, str]) -> DataFrame:
    """Pick columns by their position in ``df`` and name them: {position: name}."""
    return df.select(*[df[df.columns[pos]].alias(name) for pos, name in sorted(names.items())])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    key: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one raw table from the operational database over JDBC.

    With a numeric ``key`` and its bounds, the read is split into ``partitions``
    parallel range queries.  Columns are selected by the declared names, in order.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if key is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    df = reader.load()
    schema = RAW_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
