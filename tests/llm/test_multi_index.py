"""Approximate neighbours: recall, exact scores and ties against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import multi_index

VECTORS = "vec_id long, vector array<float>, score string"


def all_pairs(ids: np.ndarray, rows: np.ndarray, queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    norms = np.sqrt((rows**2).sum(1))
    for i in np.flatnonzero(np.isin(ids, queries)):
        score = (rows * rows[i]).sum(1) / (norms * norms[i])
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def search(spark, rows, k=5):
    table = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(3)
    found: dict[int, list] = {}
    for r in multi_index.nearest(table, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "LEAST_SEEN", 100)
    monkeypatch.setattr(multi_index, "SHARE", 0.2)
    monkeypatch.setattr(multi_index, "TILE", 150)
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    ids = np.arange(3000)
    true = all_pairs(ids, rows.astype(float), [i for i in range(0, 3000, 10)], 5)
    found = search(spark, [(int(i), row.tolist()) for i, row in zip(ids, rows)])
    assert found.keys() == true.keys() and all(len(near) == 5 for near in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 5 for q in true]) >= 0.9
    scores = {(q, i): s for q, near in all_pairs(ids, rows.astype(float), [*true], 2999).items() for i, s in near}
    assert all(s == pytest.approx(scores[q, i], abs=1e-14) for q, near in found.items() for i, s in near)


def test_equal_vectors_and_rows_that_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "TILE", 16)
    rng = np.random.default_rng(2)
    same = rng.normal(size=7).astype(np.float32).tolist()
    rows = [(i, same) for i in range(60)] + [(i, rng.normal(size=7).astype(np.float32).tolist()) for i in range(60, 75)]
    odd = [(80, None), (90, [0.0] * 7), (100, [None] + same[1:]), (110, [float("nan")] * 7), (120, [float("inf")] * 7), (None, same), (130, [])]
    found = search(spark, rows + odd + [(3, same)])
    assert set(found) == {0, 10, 20, 30, 40, 50, 60, 70}
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5] and [i for i, _ in found[50]] == [0, 1, 2, 3, 4]


def test_few_or_no_vectors(spark):
    assert search(spark, []) == {}
    assert search(spark, [(10, [1.0, 0.0])]) == {}
    assert [i for i, _ in search(spark, [(10, [1.0, 0.0]), (2, [0.0, 1.0]), (1, [1.0, 1.0, 1.0])])[10]] == [1, 2]


def test_cells_are_visited_in_order_of_distance():
    rng = np.random.default_rng(3)
    first, second, counts = rng.random(9), rng.random(7), rng.integers(0, 4, 63)
    order = [c for c in np.argsort((first[:, None] + second).ravel()) if counts[c]]
    assert multi_index.nearest_cells(first, second, counts, 10**6) == order
    some = multi_index.nearest_cells(first, second, counts, 20)
    assert some == order[: len(some)] and counts[some].sum() >= 20 > counts[some[:-1]].sum()
