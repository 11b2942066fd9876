"""Exact top-k search by inner product, branch and bound over dimensions.

Candidates and queries meet in tiles of bounded size, so any task holds one block
of each.  A tile keeps its candidates in vertical layout, one array for each
dimension.  For a query, scores grow a few dimensions at a time, those of its
largest components first.  What the remaining dimensions can still add is at most
the product of the remaining masses (norms), so candidates that can't reach the
k best any more are dropped, and later dimensions are read for the rest only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK, QUERY_BLOCK = 16_384, 2_048
LEAST_BLOCKS = 8
STEP = 8


def quantise(vector: str, steps: int = 64):
    """Each component x as floor(steps * x); null for a vector that is null or
    has a null, infinite or NaN component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def _columns(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors in vertical layout; missing trailing components are zero."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((dims, len(lists)), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = lists.flatten().to_numpy()
    return out


def best_of(query: np.ndarray, columns: np.ndarray, norms: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the candidates that can be among the k best, ties included."""
    order = np.argsort(-np.abs(query), kind="stable")
    alive, score, mass = allowed, np.zeros(len(allowed)), norms[allowed]
    left = float((query.astype(float) ** 2).sum())
    for start in range(0, len(order), STEP):
        if len(alive) <= k:
            break
        for d in order[start : start + STEP]:
            values = columns[d][alive].astype(float)
            score, mass = score + query[d] * values, mass - values**2
            left -= float(query[d]) ** 2
        reach = np.sqrt(np.maximum(mass, 0) * max(left, 0)) * (1 + 1e-9) + 1e-6
        floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
        kept = score + reach >= floor
        alive, score, mass = alive[kept], score[kept], mass[kept]
    return alive


def _search(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            dims = max(max(len(v) for v in t["vector"]) for t in (candidates, queries))
            columns, asked = _columns(candidates["vector"], dims), _columns(queries["vector"], dims)
            ids, norms = candidates["vec_id"].to_numpy(), (columns.astype(float) ** 2).sum(0)
            for i, query_id in enumerate(queries["vec_id"].to_numpy()):
                near = best_of(asked[:, i], columns, norms, np.flatnonzero(ids != query_id), k)
                scores = asked[:, i] @ columns[:, near]
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        parts = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))

    return search


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k highest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array<long>; scores must fit a
    long); ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and all
    are returned if there are fewer than k.  Rows without an id or a vector take no
    part.  Of rows that share an id, the largest vector stands for all.
    """
    known = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    known = known.checkpoint()
    queries = known.where(is_query)
    count, asked = known.count(), queries.count()
    blocks, groups = max(LEAST_BLOCKS, -(-count // CANDIDATE_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    every_group, every_block = (F.explode(F.lit([*range(n)]).cast("array<bigint>")) for n in (groups, blocks))
    left = known.select("vec_id", "vector", block.alias("block"), every_group.alias("group"))
    right = queries.select("vec_id", "vector", every_block.alias("block"), group.alias("group"))
    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
