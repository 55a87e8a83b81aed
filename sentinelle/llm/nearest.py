"""Exact nearest neighbours by cosine, as a join of blocks of a matrix.

Queries and vectors are dealt into blocks, and each pair of blocks is one tile.
Inside a tile both sides are rounded to 8-bit integers, whose products are cheap
and come with a bound on the rounding error.  Pairs that the bound rules out of a
query's nearest are dropped; the others are computed from the original vectors
in double precision and merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import named

QUERY_BLOCK = 8192
VECTOR_BLOCK = 8192


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scale and length of the rounding error of each unit vector."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale[:, None], axis=1)


def _few_of_each(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that ``most`` equal vectors with smaller ids come before."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))[:, 0]
    same = np.unique(rows, return_inverse=True)[1]
    order = np.lexsort((ids, same))
    again = np.append(False, (ids[order][1:] == ids[order][:-1]) & (same[order][1:] == same[order][:-1]))
    order = order[~again]
    groups = same[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < most]


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest rows of a tile for each query, as (query, id, cosine); ties go to smaller ids."""
    kept = _few_of_each(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    lengths = [np.linalg.norm(x, axis=1) for x in (queries, vectors)]
    (q, qs, qe), (v, vs, ve) = (quantised(x / n[:, None]) for x, n in zip((queries, vectors), lengths))
    # Sums of products of 8-bit integers are exact in single precision up to 1,040 dimensions.
    exact = np.float32 if q.shape[1] <= 1040 else np.float64
    v = v.T.astype(exact)
    found = []
    for low in range(0, len(queries), 256):
        part = slice(low, low + 256)
        about = (q[part].astype(exact) @ v) * qs[part, None] * vs
        error = qe[part, None] + (1 + qe[part, None]) * ve + 1e-9
        about[query_ids[part, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.partition(about - error, -k, axis=1)[:, -k]
            row, column = np.nonzero((about + error >= least[:, None]) & (about > -np.inf))
        else:
            row, column = np.nonzero(about > -np.inf)
        # Summed row by row, so that equal vectors get equal cosines.
        cosines = (queries[low + row] * vectors[column]).sum(axis=1) / (lengths[0][low + row] * lengths[1][column])
        cuts = np.searchsorted(row, np.arange(len(about) + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            best = heapq.nsmallest(k, zip((-cosines[a:b]).tolist(), ids[column[a:b]].tolist()))
            found += [(int(query_ids[low + i]), c, -s) for s, c in best]
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", query_block: int = QUERY_BLOCK, vector_block: int = VECTOR_BLOCK) -> DataFrame:
    """The ``k`` rows nearest to each row where ``is_query`` holds, among all rows with another key.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine), nearest
    first, ties to the smaller key; all other rows, if there are fewer than ``k``.
    Vectors that are null, empty or zero or hold a null or non-finite component take
    no part, nor do rows without a key; vectors of different lengths are not compared.
    """
    values = named(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.where(usable & named(key).isNotNull()).select(named(key).cast("long").alias("id"), values.alias("v"), is_query.alias("is_query"), F.size(values).alias("size"))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = max(1, -(-total // vector_block)), max(1, -(-asked // query_block))

    def dealt(own: int, other: int, own_name: str, other_name: str, rows: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return rows.withColumn(own_name, F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")).withColumn(other_name, every).drop("is_query")

    tile = ["size", "down", "across"]
    queries = dealt(down, across, "down", "across", rows.where("is_query")).groupBy(*tile)
    candidates = dealt(across, down, "across", "down", rows).groupBy(*tile)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            (a, x), (b, y) = ((t["id"].to_numpy(), np.concatenate([c.flatten().to_numpy() for c in t["v"].chunks]).reshape(t.num_rows, -1)) for t in (left, right))
            found = nearest_in_tile(a, x, b, y, k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    best = queries.cogroup(candidates).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
