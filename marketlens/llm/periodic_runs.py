"""Periodic runs: stretches of a text that repeat the same words at least three times.

A run has a smallest period, in words, and can't be extended either way without
breaking it.  Short periods are found by comparing each text with itself at every
lag.  Longer ones are found at several scales: at each, every word position gets
a hash of the words from there on, nearly a period long, and the least hashes of
a sliding window (minimizers) are kept.  Inside a run, the same minimizer comes
back exactly one period later, and never sooner.  So neighbouring equal minimizers
are the seeds, which are then extended to both sides as far as the words agree.

Texts of a batch are laid end to end, longest first, so a scale works on the front
part of one array: the texts that are long enough for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.batches import append_columns
from marketlens.llm.hashing import mix

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this are found by comparing at each lag.
SHORT = 32
#: The longest period of a scale by its shortest.  Below 2, as three periods must hold two windows a period apart.
SCALE = 1.5

FIELDS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

_BASE = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _least_length(period: np.ndarray | int) -> np.ndarray | int:
    return np.maximum(LEAST_WORDS, LEAST_PERIODS * period)


def _runs_at_lag(words: np.ndarray, period: int) -> np.ndarray:
    """``start, length, period`` of all stretches that keep this period."""
    same = np.flatnonzero(words[period:] == words[:-period])
    need = int(_least_length(period)) - period
    if len(same) < need:
        return np.zeros((0, 3), np.int64)
    cut = np.flatnonzero(np.diff(same) != 1)
    first, last = same[np.concatenate([[0], cut + 1])], same[np.concatenate([cut, [len(same) - 1]])]
    long = last - first + 1 >= need
    return np.stack([first, last - first + 1 + period, np.full(len(first), period)], 1)[long]


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` neighbours."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``width`` positions."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = _window_least(hashes, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    # The greatest window minimum around a position, as the least of the complements.
    return np.flatnonzero(~_window_least(~around, width) == hashes)


class _Sums:
    """Hashes of any stretch of words from running sums."""

    def __init__(self, words: np.ndarray) -> None:
        values = mix(words.astype(np.uint64) + np.uint64(1))
        self.power = _powers(_BASE, len(words) + 1)
        self.back = _powers(_INVERSE, len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(values * self.power[:-1], out=self.sums[1:])

    def grams(self, size: int, end: int) -> np.ndarray:
        """A hash for each stretch of ``size`` words before ``end``."""
        count = max(0, end - size + 1)
        return mix((self.sums[size : size + count] - self.sums[:count]) * self.back[:count])

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on equal those from ``b`` on (a < b)."""
        of_a, of_b = self.sums[a + size] - self.sums[a], self.sums[b + size] - self.sums[b]
        return of_a * self.power[b - a] == of_b

    def common(self, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` (a < b) on ahead, or before them."""
        low, high = np.zeros(len(a), np.int64), (len(self.sums) - 1 - b if ahead else a.copy())
        while (low < high).any():
            half = (low + high + 1) // 2
            fits = self.same(a, b, half) if ahead else self.same(a - half, b - half, half)
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        return low


def _seeds(sums: _Sums, least: int, top: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal neighbouring minimizers ``least`` to ``top`` words apart: the first
    one's position, and their distance."""
    hashes = sums.grams(top - 1, end)
    at = _minimizers(hashes, 2 * least - top + 2)
    order = np.argsort(hashes[at], kind="stable")
    at, found = at[order], hashes[at][order]
    lag = np.diff(at)
    seed = (found[1:] == found[:-1]) & (lag >= least) & (lag <= top)
    return at[:-1][seed], lag[seed]


def _extended(words: np.ndarray, sums: _Sums, at: np.ndarray, lag: np.ndarray) -> list[np.ndarray]:
    """The runs that the seeds belong to."""
    before, after = sums.common(at, at + lag, False), sums.common(at, at + lag, True)
    rows = np.stack([at - before, before + after + lag, lag], 1)
    found = []
    for row in np.unique(rows[rows[:, 1] >= _least_length(lag)], axis=0):
        start, length, period = row
        end = start + length
        if np.array_equal(words[start : end - period], words[start + period : end]):
            found.append(row[None])
        else:
            # Two different stretches had the same hash: compare word by word.
            found.append(_runs_at_lag(words, int(period)))
    return found


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as word numbers, its runs as rows ``start, length,
    period`` in order of start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    # After each text comes a number that occurs nowhere else, so no run crosses it.
    words = np.full(starts[-1], -1, np.int64)
    for i, start in zip(order, starts):
        words[start : start + len(texts[i])] = texts[i]
    gaps = starts[1:] - 1
    words[gaps] = words.max(initial=0) + 1 + np.arange(len(gaps))

    def end_of(least: int) -> int:
        """Where the texts with at least so many words end."""
        return int(starts[np.searchsorted(-sizes, -least, side="right")])

    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, SHORT + 1):
        end = end_of(int(_least_length(period)))
        if end > period:
            found.append(_runs_at_lag(words[:end], period))
    least, sums = SHORT + 1, None
    while end := end_of(LEAST_PERIODS * least):
        sums = sums or _Sums(words[:end])
        top = int(least * SCALE)
        found += _extended(words, sums, *_seeds(sums, least, top, end))
        least = top + 1
    runs = np.concatenate(found)
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs, text = (x[text == np.searchsorted(starts, runs[:, 0] + runs[:, 1] - 1, side="right") - 1] for x in (runs, text))
    # A stretch that keeps several periods is a run of the smallest.
    by_place = np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))
    runs, text = runs[by_place], text[by_place]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs, text = runs[first], text[first]
    by_text = np.lexsort((runs[:, 2], runs[:, 0], text))
    runs, text = runs[by_text], text[by_text]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    out: list[np.ndarray] = [np.zeros((0, 3), np.int64)] * len(texts)
    for k, i in enumerate(order):
        if bounds[k] < bounds[k + 1]:
            out[i] = runs[bounds[k] : bounds[k + 1]] - [starts[k], 0, 0]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _describe(texts: list[str | None]) -> list[pa.Array]:
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    numbers = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    bounds = np.cumsum([0] + [len(words) for words in split])
    runs = find_runs([numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    fields = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
    offsets = pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32())
    collapsed = [_collapsed(words, r).decode("utf-8", "surrogatepass") for words, r in zip(split, runs)]
    return [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, fields), pa.array(collapsed, pa.string())]


def describe_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    Words are what stands between spaces and ``\\t\\n\\v\\f\\r``, counted from 0.  A run
    has 24 words or more and at least three periods; ``runs`` lists each one's start,
    length and period in words.  ``collapsed`` is the text with the first period of each
    run only, its words joined by single spaces.  A missing text has no words.
    Existing columns of these names are replaced; ``keep`` names the old columns to return.
    """
    return append_columns(docs, "text", FIELDS, _describe, keep)
