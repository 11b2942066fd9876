"""Approximate nearest neighbours by cosine with an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids for each half make
a fine grid of cells.  A query walks through the cells in order of the summed distance of
its halves to the cell's two centroids, with a heap, until they hold enough vectors.
What these cells hold is then ranked by the exact cosine of the original vectors.

The centroids come from a bounded sample; every vector is indexed.  Cells are packed
into tiles of bounded size, and a cell that holds more is split, however many equal
vectors there are.  A query visits only the tiles that hold one of its cells.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Centroids of each half, and the vectors that they are fitted on at most.
CENTROIDS, SAMPLE, FIT_ROUNDS = 32, 20_000, 10
#: A query looks at this share of all vectors, and at no fewer than this number.  On unclustered
#: vectors of 64 dimensions this finds 97 of 100 true neighbours; clustered ones need far less.
SHARE, LEAST_SEEN = 0.6, 2_000
#: Vectors of a tile, and queries that meet it at a time.
TILE, QUERIES = 32_768, 2_048
LEAST_TILES = 8


def usable(vector: str) -> Column:
    """Whether a vector exists, has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows; missing trailing components are zero."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dims))
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(1))


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of the rows to the centroids, less the rows' own squares."""
    return (centroids**2).sum(1) - 2 * rows @ centroids.T


def fit_centroids(rows: np.ndarray, count: int) -> np.ndarray:
    """k-means from evenly spread starting rows."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(FIT_ROUNDS):
        nearest = _distances(rows, centroids).argmin(1)
        for k in np.unique(nearest):
            centroids[k] = rows[nearest == k].mean(0)
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of ``first[a] + second[b]``, until they hold ``wanted`` vectors.
    Cell ``a * len(second) + b`` holds ``counts`` of them."""
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[by_first].tolist(), second[by_second].tolist()
    heap, cells, seen = [(a[0] + b[0], 0, 0)], [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * len(b) + int(by_second[j])
        if counts[cell]:
            cells.append(cell)
            seen += int(counts[cell])
        # Each pair is pushed once: along the second half always, along the first from its start.
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def pack_cells(counts: list[int], size: int) -> tuple[list[int], list[int]]:
    """The first tile of each cell, and over how many it is spread: one that it shares
    with its neighbours, or several of its own if it has more than ``size`` vectors."""
    tiles, parts, tile, held = [], [], 0, 0
    for count in counts:
        own = -(-count // size)
        if held and held + count > size:
            tile, held = tile + 1, 0
        tiles.append(tile)
        parts.append(max(1, own))
        tile, held = (tile + own, 0) if own > 1 else (tile, held + count)
    return tiles, parts


def _search(k: int, dims: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(candidates) and len(queries):
            candidates = candidates.sort_by("cell")
            cells, ids = candidates["cell"].to_numpy(), candidates["vec_id"].to_numpy()
            rows, asked = _matrix(candidates["vector"], dims), _matrix(queries["vector"], dims)
            norms, own = _norms(rows), _norms(asked)
            for i, (query_id, wanted) in enumerate(zip(queries["vec_id"].to_pylist(), queries["cells"])):
                met = np.flatnonzero(np.isin(cells, wanted.values.to_numpy()) & (ids != query_id))
                rough = rows[met] @ asked[i] / norms[met]
                if len(met) > k:
                    met = met[rough >= np.partition(rough, -k)[-k] - 1e-9 * own[i]]
                # Equal vectors must get equal scores, whatever their place: each row is summed alone.
                score = (rows[met] * asked[i]).sum(1) / (norms[met] * own[i])
                best = np.lexsort((ids[met], -score))[:k]
                found.append((np.full(len(best), query_id), ids[met][best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """About the k nearest other vectors of each query vector, by cosine.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` is a condition on ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and all are returned if there are fewer than k.  Vectors that are missing, zero or
    not finite, and those without an id, take no part.  Of rows that share an id, the
    largest vector stands for all.
    """
    spark = vectors.sparkSession
    known = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(usable("vector"))
    known = known.where("vec_id is not null").groupBy("vec_id").agg(F.max("vector").alias("vector")).checkpoint()
    total, dims = known.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = -(-dims // 2)
    sample = _matrix(known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"], dims)
    sample /= _norms(sample)[:, None]
    books = fit_centroids(sample[:, :half], CENTROIDS), fit_centroids(sample[:, half:], CENTROIDS)

    def distances(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("vector"), dims)
        rows /= _norms(rows)[:, None]
        return _distances(rows[:, :half], books[0]), _distances(rows[:, half:], books[1])

    def place(batches):
        for batch in batches:
            first, second = distances(batch)
            yield batch.append_column("cell", pa.array(first.argmin(1) * len(books[1]) + second.argmin(1)))

    index = known.mapInArrow(place, "vec_id long, vector array<double>, cell long").checkpoint()
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, count in index.groupBy("cell").count().toLocalIterator():
        counts[cell] = count
    tiles, parts = pack_cells(counts.tolist(), max(1, min(TILE, -(-total // LEAST_TILES))))
    wanted = max(LEAST_SEEN, int(SHARE * total))

    def probe(batches):
        for batch in batches:
            cells = [nearest_cells(a, b, counts, wanted) for a, b in zip(*distances(batch))]
            visited = [sorted({tiles[c] + part for c in found for part in range(parts[c])}) for found in cells]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cells, pa.list_(pa.int64())), pa.array(visited, pa.list_(pa.int64()))],
                ["vec_id", "vector", "cells", "tiles"],
            )

    queries = index.where(is_query).select("vec_id", "vector").mapInArrow(
        probe, "vec_id long, vector array<double>, cells array<long>, tiles array<long>"
    )
    groups = max(1, -(-index.where(is_query).count() // QUERIES))
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    first_tile, split = (F.get(F.lit(of_cell).cast("array<bigint>"), F.col("cell").cast("int")) for of_cell in (tiles, parts))
    left = index.withColumn("tile", first_tile + F.pmod(F.xxhash64("vec_id"), split))
    left = left.withColumn("group", F.explode(F.lit([*range(groups)]).cast("array<bigint>")))
    right = queries.select("vec_id", "vector", "cells", F.explode("tiles").alias("tile"), group.cast("bigint").alias("group"))
    found = left.groupBy("tile", "group").cogroup(right.groupBy("tile", "group")).applyInArrow(
        _search(k, dims), "query_id long, vec_id long, score double"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
