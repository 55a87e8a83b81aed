"""Tokens of each section of a document, from one encoding of the whole text.

Counting sections one by one would encode their edges differently from the
document they belong to.  Here the whole text is encoded once, and each token's
span of characters is joined to the sections it overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import named, schema_of
from .tokenize import encoder
from .words import chunks


def attribute(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The section of each token, sections being the spans between ``cuts``.

    A token that crosses a border belongs to the section that holds most of its
    characters, the first of them if several hold as many.
    """
    section = np.searchsorted(cuts, starts, side="right") - 1
    last = np.maximum(section, np.searchsorted(cuts, ends, side="left") - 1)
    crossing = np.flatnonzero(last > section)
    if len(crossing):
        spans = last[crossing] - section[crossing] + 1
        token = np.repeat(crossing, spans)
        at = section[token] + np.arange(len(token)) - np.repeat(np.cumsum(spans) - spans, spans)
        overlap = np.minimum(ends[token], cuts[at + 1]) - np.maximum(starts[token], cuts[at])
        order = np.lexsort((at, -overlap, token))
        best = order[np.unique(token[order], return_index=True)[1]]
        section[token[best]] = at[best]
    return np.clip(section, 0, max(0, len(cuts) - 2))


def count_section_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line of each text: key, ``section`` (from 0), ``start``, ``length`` and ``n_tokens``.

    A line includes its line feed; ``start`` and ``length`` count characters.  The
    tokens of a document's sections add up to those of its whole text.  Null and
    empty texts have one empty section.  Repeated keys give repeated rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, positions=True)
        for batch in batches:
            for rows, texts in chunks(batch, "_text"):
                found = encode.encode(texts)
                # Characters before each byte: all but the continuation bytes of UTF-8 begin one.
                characters = np.zeros(len(texts.data) + 1, np.int64)
                np.cumsum((texts.data & 0xC0) != 0x80, out=characters[1:])
                lines = np.flatnonzero(texts.data == 0x0A) + 1
                begins = np.union1d(texts.offsets[:-1], lines)
                begins = begins[begins < len(texts.data)]
                cuts = characters[np.append(begins, len(texts.data))]
                tokens = np.bincount(attribute(characters[found.starts], characters[found.ends], cuts), minlength=len(begins))
                sections = np.diff(np.searchsorted(begins, texts.offsets))
                owner = np.repeat(np.arange(rows.num_rows), sections)
                within = np.arange(len(owner)) - np.repeat(np.cumsum(sections) - sections, sections)
                empty = np.flatnonzero(sections == 0)
                values = [within, cuts[:-1] - characters[texts.offsets[:-1]][owner], np.diff(cuts), tokens]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_key").take(pa.array(np.append(owner, empty))), *(pa.array(np.append(x, np.zeros_like(empty)), kind) for x, kind in zip(values, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                    names=[key, "section", "start", "length", "n_tokens"],
                )

    added = [("section", "int"), ("start", "long"), ("length", "long"), ("n_tokens", "long")]
    return docs.select(named(key).alias("_key"), named(text).cast("string").alias("_text")).mapInArrow(count, schema_of(docs, [key], added))
