"""Exactly-once micro-batch plumbing shared by the streaming jobs.

Each micro-batch writes its output as its own ``batch_id=<n>`` partition with a
dynamic partition overwrite.  A batch replayed after a stop rewrites the same
partition, and the stream's checkpoint records which batches are done, so
every input row is counted exactly once however often the job restarts.
Aggregating jobs write per-batch partial aggregates; the current result is the
merge of all partials, so the stream itself keeps no unbounded state and late
rows, however late, land in their own key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.readers import table_path
from ..sources.store import read_if_written

BATCH = "batch_id"


def read_stream(spark: SparkSession, root: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over one source table (a folder of parquet files, or one file).

    New files added to the folder are picked up by later micro-batches.  A table
    stored as a single file is streamed from its folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (replacing a replay)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH).parquet(path)
    )


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written so far (an empty frame before the first batch)."""
    written = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if written is None else written.drop(BATCH)
