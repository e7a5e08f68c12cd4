"""Exact search for the vectors with the largest inner products.

Components are small integers, called impacts. An index block keeps them split
into levels of descending weight, one posting segment per dimension and level.
As every vector has every dimension, a segment is stored as a dense row, not as
a list of ids. A search scores all queries of a block against one level at a
time. What the levels not yet read can add to a score is bounded by the lengths
of the vectors' remainders. Once that proves which vectors can't be among the
best, only the others are scored exactly.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Vectors and queries in one block.
INDEX_BLOCK, QUERY_BLOCK = 16_384, 1_024
#: Steps of the impact levels; the last remainder is read in the exact scoring.
LEVELS = (16, 2)
#: A level isn't read if fewer vectors per query than this are possible members.
FEW = 64


def quantised(vector: Column, scale: int) -> Column:
    """Components as whole numbers: floor(scale * x). Null for a null vector and
    for one with a null or non-finite component."""
    infinite = float("inf")
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(infinite))
    )
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(column), width), np.int64)
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` best vectors of a block for each query: query ids, ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    reach = np.abs(vectors).max(initial=1) * np.abs(queries).max(initial=1) * max(1, vectors.shape[1])
    kind = np.float32 if reach < 2**22 else np.float64
    weight = queries.astype(kind)
    length = np.linalg.norm(queries.astype(np.float64), axis=1).astype(kind)[:, None]
    partial = np.zeros((len(queries), len(vectors)), kind)
    possible = np.ones(partial.shape, bool)
    own = ids[None, :] == query_ids[:, None]
    rest = vectors
    kth = len(ids) - min(k, len(ids))
    for step in LEVELS:
        if possible.sum() <= FEW * len(queries):
            break
        level = (rest + step // 2) // step * step
        rest = rest - level
        partial += weight @ level.T.astype(kind)
        slack = length * (np.linalg.norm(rest.astype(np.float64), axis=1).astype(kind) * kind(1.0001) + kind(0.01))
        least = np.where(own, -np.inf, partial - slack).astype(kind)
        # k vectors score at least this, so a vector that can't reach it is no member.
        bar = np.partition(least, kth, axis=1)[:, kth, None]
        possible = partial + slack >= bar
    possible &= ~own
    found = []
    for q in range(len(queries)):
        at = np.flatnonzero(possible[q])
        scores = vectors[at] @ queries[q]
        top = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(top), query_ids[q]), ids[at][top], scores[top]))
    return tuple(np.concatenate(c) for c in zip(*found))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest inner products.

    Both tables have ``vec_id`` and ``impacts``, an array of whole numbers, and
    may share rows; a vector is never a result for the query with its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query has fewer rows when there are fewer vectors.
    Rows whose id or impacts are null take no part. Where lengths differ,
    missing components count as 0. Rows that repeat an id repeat in the result.
    Exact while scores stay below 2**53. Queries meet vectors in blocks of
    bounded size, whose best are merged.
    """
    vectors, queries = (t.select("vec_id", "impacts").dropna() for t in (vectors, queries))
    index_blocks = ceil(vectors.count() / INDEX_BLOCK)
    query_blocks = ceil(queries.count() / QUERY_BLOCK)

    def blocks(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))

    left = vectors.withColumn("block", blocks(index_blocks)).withColumn("part", every(query_blocks))
    right = queries.withColumn("part", blocks(query_blocks)).withColumn("block", every(index_blocks))

    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(index) or not len(asked):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        width = max(pc.max(pc.list_value_length(t["impacts"])).as_py() for t in (index, asked))
        found = search_block(
            index["vec_id"].to_numpy(),
            _matrix(index["impacts"], width),
            asked["vec_id"].to_numpy(),
            _matrix(asked["impacts"], width),
            k,
        )
        return pa.table([pa.array(c, pa.int64()) for c in found], names=names)

    best = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInArrow(run, "query_id long, vec_id long, score long")
    )
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
