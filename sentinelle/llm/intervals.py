"""Columns that hold runs of words as arrays of (first, end)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(runs: Column) -> Column:
    """The runs in order, those that overlap or touch made one."""
    ordered = F.array_sort(runs)
    start = F.array().cast("array<struct<first:int,end:int>>")

    def add(done, run):
        last = F.element_at(done, -1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["end"], run["end"]).alias("end"))
        apart = (F.size(done) == 0) | (run["first"] > F.try_element_at(done, F.lit(-1))["end"])
        return F.when(apart, F.concat(done, F.array(run))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown)))

    return F.aggregate(ordered, start, add)
