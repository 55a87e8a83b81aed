"""Dense 0-based numbering of a sorted column without a single-partition window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PID, _MID = "_range_pid", "_range_mid"


def sequential_index(df: DataFrame, order_col: str, index_col: str = "idx") -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2, ... in ascending ``order_col`` order.

    The rows are range-partitioned and sorted within each partition, so no task
    ever holds more than its range.  Per-partition counts (one small row per
    partition) give each partition its starting offset.  The sorted table is
    checkpointed first, so the counting pass and the numbering pass see the same
    partitions.  ``order_col`` must be unique.
    """
    spark = df.sparkSession
    ranged = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted((r[_PID], r["count"]) for r in ranged.groupBy(_PID).count().collect())
    starts = [0, *accumulate(c for _, c in counts)][:-1]
    offsets = spark.createDataFrame(
        [(pid, start) for (pid, _), start in zip(counts, starts)] or [(0, 0)],
        f"{_PID} int, _range_start long",
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(index_col, (F.col("_range_start") + local).cast("int"))
        .drop(_PID, _MID, "_range_start")
    )
