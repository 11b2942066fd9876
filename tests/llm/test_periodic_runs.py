"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import periodic_runs
from tests.llm.rows import documents, odd_texts


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every lag, every stretch; the smallest period of each place counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng: random.Random) -> np.ndarray:
    """Stretches of all kinds of periods, some a little too short for a run."""
    words: list[int] = []
    for _ in range(rng.randint(0, 4)):
        kinds, period = rng.choice([1, 2, 3, 1000]), rng.randint(1, rng.choice([5, 40, 150, 300]))
        base = [rng.randrange(kinds) for _ in range(period)]
        words += [base[i % period] for i in range(int(period * rng.choice([1, 2, 2.9, 3, 3.01, 3.5, 7])))]
    return np.array(words, np.int64)


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_the_search_over_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(8):
        texts = [repetitive(rng) for _ in range(rng.randint(0, 9))]
        for text, runs in zip(texts, periodic_runs.find_runs(texts)):
            assert [tuple(r) for r in runs.tolist()] == all_runs(text.tolist())


def test_equal_hashes_of_different_words_make_no_run(monkeypatch):
    """With a hash that tells no words apart, every seed must fall back to the words."""
    monkeypatch.setattr(periodic_runs, "mix", lambda x: np.zeros_like(x))
    rng = random.Random(5)
    base = [rng.randrange(1000) for _ in range(50)]
    text = np.array([rng.randrange(1000) for _ in range(30)] + base * 4 + [rng.randrange(1000) for _ in range(30)])
    assert all(tuple(r) in all_runs(text.tolist()) for r in periodic_runs.find_runs([text])[0].tolist())


def test_described_documents(spark):
    lines = "one two three four five six seven eight\n" * 4
    texts = [*odd_texts(), "before " + lines + "after", "word " * 23, "word\t" * 24]
    docs = documents(spark, texts).withColumn("runs", F.lit("clash"))
    found = {r.doc_id: r for r in periodic_runs.describe_runs(docs, keep=["doc_id", "runs", "source"]).collect()}
    assert set(found[0].asDict()) == {"doc_id", "source", "n_words", "runs", "collapsed"}
    for i, text in enumerate(texts[:16] + texts[-3:]):
        i = i if i < 16 else len(texts) - 19 + i
        words = (text or "").encode().split()
        assert found[i].n_words == len(words)
        assert [tuple(r) for r in found[i].runs] == all_runs(words)
    n = len(texts)
    assert [tuple(r) for r in found[n - 3].runs] == [(1, 32, 8)]
    assert found[n - 3].collapsed == "before one two three four five six seven eight after"
    assert found[n - 2].runs == [] and found[n - 1].collapsed == "word"
    assert found[0].collapsed == found[2].collapsed == ""


def test_no_documents(spark):
    assert periodic_runs.describe_runs(documents(spark, [])).count() == 0
