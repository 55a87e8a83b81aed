"""Bounded samples of labelled documents, and models fitted on them in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import add_columns, named
from .words import Texts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """About ``limit`` labelled documents at most, picked by a hash of the key: ``key``, ``label`` and ``text``.

    Rows without a label are left out.  The sample is small by its limit, so the
    documents are filtered against it where they are read.
    """
    labels = labels.where(named(label).isNotNull()).select(named(key).alias("key"), named(label).cast("int").alias("label"))
    share = min(1.0, limit / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select(named(key).alias("key"), named(text).alias("text")).join(F.broadcast(picked), "key")


def fit_in_one_task(sample: DataFrame, describe: Callable[[Texts], list[bytes]], fit: Callable[[list[bytes], list[int]], bytes]) -> bytes:
    """Describe the sample's texts where they lie, then fit a model to the descriptions in one task.

    The task gets them in a fixed order, so it fits the same model when it is run again.
    """
    described = add_columns(sample, lambda texts: [pa.array(describe(texts), pa.binary())], [("x", "binary")], keep=["key", "label"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xs: list[bytes] = []
        ys: list[int] = []
        for batch in batches:
            xs += batch.column("x").to_pylist()
            ys += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_pydict({"model": pa.array([fit(xs, ys)], pa.binary())})

    one = described.repartition(1).sortWithinPartitions(F.xxhash64("key"), "key", "label", "x")
    found = one.mapInArrow(run, "model binary").first()
    return bytes(found["model"]) if found else fit([], [])
