"""Columns computed from whole texts, beside the columns a table already has."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, chunks


def named(name: str):
    """The column of exactly this name, whatever characters it has."""
    return F.col(f"`{name}`")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name, in whatever case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_of(df: DataFrame, names: Sequence[str], added: Sequence[tuple[str, str]] = ()) -> str:
    kinds = [(n, df.schema[n].dataType.simpleString()) for n in names]
    return ", ".join(f"`{n}` {kind}" for n, kind in [*kinds, *added])


def add_columns(docs: DataFrame, compute: Callable[[Texts], Sequence[pa.Array]], added: Sequence[tuple[str, str]], text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the columns that ``compute`` makes from some rows' texts, as (name, type) in ``added``.

    Null texts are empty.  ``keep`` names the columns to carry along, all by
    default; a column with the name of an added one is replaced.
    """
    names = [name for name, _ in added]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = text if text in kept and dict(docs.dtypes)[text] == "string" else free_name(docs, "_text")
    sent = docs.select(*map(named, kept), *([] if source in kept else [named(text).cast("string").alias(source)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, source):
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *compute(texts)], names=[*kept, *names])

    return sent.mapInArrow(run, schema_of(docs, kept, added))
