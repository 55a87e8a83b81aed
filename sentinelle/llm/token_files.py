"""Corpora as flat token files that training jobs map into memory.

``write_token_files`` encodes documents in key order.  Each Spark partition
writes one file of unsigned integers (2 bytes each if the vocabulary fits, else
4), one of 64-bit token offsets (one per document and the end) and one of the
documents' 64-bit keys.  The ``manifest`` table beside them names the files that
count, in order, with the corpus position of each one's first token: the prefix
sum of the token counts before it.  A task that is run again writes under new
names, and only the manifest's names are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokenize import encoder
from .words import chunks

#: Stands for a null key in the key files.
NULL_KEY = np.iinfo(np.int64).min
_PART = "part int, name string, id_bytes int, documents long, tokens long"
_READ_TOKENS = 1 << 20


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder in the cluster's shared storage, and the folder's path there."""
    if folder.startswith("/"):
        folder = f"file://{folder}"
    elif folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.replace("file:", "file://", 1)
    files, path = pafs.FileSystem.from_uri(folder)
    return (pafs.LocalFileSystem(use_mmap=True) if files.type_name == "local" else files), path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document's text plus ``end_id`` into token files under ``folder``, in key order.

    Null texts are empty; null keys come first; rows with equal keys stay next to
    each other; other columns are ignored.  An empty table gives an empty corpus.
    Returns the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = np.uint16 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        documents = tokens = 0
        with files.open_output_stream(f"{path}/{name}.tokens") as ids, files.open_output_stream(f"{path}/{name}.offsets") as offsets, files.open_output_stream(f"{path}/{name}.keys") as keys:
            for batch in batches:
                for rows, texts in chunks(batch, "text"):
                    found = encode.encode(texts)
                    ends = found.first[1:]
                    ids.write(np.insert(found.ids.astype(kind), ends, kind(end_id)).tobytes())
                    offsets.write((tokens + found.first[:-1] + np.arange(rows.num_rows)).astype("<i8").tobytes())
                    keys.write(rows.column("key").fill_null(int(NULL_KEY)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                    documents += rows.num_rows
                    tokens += int(found.first[-1]) + rows.num_rows
            offsets.write(np.array([tokens], "<i8").tobytes())
        if documents:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "id_bytes": kind().itemsize, "documents": documents, "tokens": tokens}], schema=_PART_ARROW)

    spark = docs.sparkSession
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, _PART).write.parquet(f"{folder}/parts")
    # One small row for each file, as many as the write had tasks.
    parts = spark.read.schema(_PART).parquet(f"{folder}/parts").orderBy("part").collect()
    bases = np.cumsum([0, *(p["tokens"] for p in parts)])
    rows = [(*p, int(base)) for p, base in zip(parts, bases)]
    spark.createDataFrame(rows, f"{_PART}, first_token long").coalesce(1).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


_PART_ARROW = pa.schema([("part", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_PART}, first_token long").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of a token corpus: key, ``start`` (tokens before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the tokens, the end id included, as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            mapped = [np.frombuffer(files.open_input_file(f"{path}/{part['name']}.{kind}").read_buffer(), dtype) for kind, dtype in (("tokens", f"<u{part['id_bytes']}"), ("offsets", "<i8"), ("keys", "<i8"))]
            tokens, offsets, keys = mapped
            at = 0
            while at < len(keys):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _READ_TOKENS, side="right")) - 1)
                end = min(end, len(keys))
                ids = np.ascontiguousarray(tokens[offsets[at] : offsets[end]], "<u4")
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - at, [None, pa.py_buffer((offsets[at : end + 1] - offsets[at]) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:end], mask=keys[at:end] == NULL_KEY), pa.array(offsets[at:end] + part["first_token"]), pa.array(np.diff(offsets[at : end + 1])), ids.cast(pa.binary())],
                    names=[key, "start", "n_tokens", "ids"],
                )
                at = end

    manifest = read_manifest(spark, folder)
    files = max(1, manifest.count())
    return manifest.repartition(files, "part").mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
