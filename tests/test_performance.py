"""Sets, portfolios and the forecast's backtest against plain calculations on small data."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from marketlens.functions.schemas import PRICES
from marketlens.plans import base, forecast, market, performance
from tests.builders import day


@pytest.mark.parametrize("seed", range(4))
def test_weights_are_as_good_as_the_best_of_a_grid(seed):
    rng = np.random.default_rng(seed)
    returns, days = rng.normal(0.001 * (seed - 1), 0.03, (3, 60)) * np.array([[1], [2], [0.3]]), 70
    whole = np.hstack([returns, np.zeros((3, 10))])
    weights, reached = performance.best_weights(returns, days, 5.0)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    mean, cov = whole.mean(1), np.cov(whole, bias=True)
    assert reached == pytest.approx(mean @ weights - 2.5 * weights @ cov @ weights)
    a, b = np.meshgrid(np.linspace(0, 1, 301), np.linspace(0, 1, 301))
    grid = np.stack([a, b, 1 - a - b])[:, a + b <= 1]
    best = (mean @ grid - 2.5 * np.einsum("in,ij,jn->n", grid, cov, grid)).max()
    assert reached >= best - 0.01 * abs(best)


def test_portfolios_of_sets(spark):
    rng = random.Random(1)
    rows = [(day(n), t, 1.0, 1.0, 1.0, 50 + rng.random(), 1.0) for t in "ABC" for n in range(0, 40, "ABC".index(t) + 1)]
    rows += [(day(0), "ONE", 1.0, 1.0, 1.0, 5.0, 1.0), (day(1), "ONE", 1.0, 1.0, 1.0, 0.0, 1.0)]
    sets = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (2, "A"), (3, "C"), (3, "ONE"), (4, "ONE")], "set_id long, ticker string")
    found = {(r.set_id, r.ticker): r for r in performance.best_portfolios(sets, spark.createDataFrame(rows, PRICES)).collect()}
    assert set(found) == {(1, "A"), (1, "B"), (2, "A"), (2, "B"), (3, "C")}
    assert found[1, "A"].weight == found[2, "A"].weight and found[3, "C"].weight == 1.0
    assert found[1, "A"].weight + found[1, "B"].weight == pytest.approx(1)


def test_a_large_set_is_solved_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    moves = rng.normal(0.0005, 0.02, (30, 60)) + rng.normal(0, 0.004, (30, 1))
    closes = 50 * np.cumprod(1 + np.column_stack([np.zeros(30), moves]), axis=1)
    rows = [(day(n), f"T{i:02}", 1.0, 1.0, 1.0, float(c), 1.0) for i, series in enumerate(closes) for n, c in enumerate(series)]
    sets = spark.createDataFrame([(1, f"T{i:02}") for i in range(30)] + [(2, "T00"), (2, "T01")], "set_id long, ticker string")
    solve = performance.best_weights

    def bounded(returns, *more):
        assert len(returns) <= 12
        return solve(returns, *more)

    monkeypatch.setattr(performance, "best_weights", bounded)
    found = performance.best_portfolios(sets, spark.createDataFrame(rows, PRICES), together=4).collect()
    large = {r.ticker: r for r in found if r.set_id == 1}
    returns = closes[:, 1:] / closes[:, :-1] - 1
    best = solve(np.column_stack([np.zeros(30), returns]), 61, 5.0)[1]
    assert len(large) == 30 and len(found) == 32 and sum(r.weight for r in large.values()) == pytest.approx(1)
    assert large["T00"].utility >= best - 0.005 * abs(best)


def test_backtest_learns_from_the_past_only(spark, sf_small):
    rows = market.features(base.price_table(spark, sf_small)).where("date >= '2023-01-01'").checkpoint()
    found = {r.month: r for r in forecast.monthly_errors(rows, "2023-06-15").collect()}
    assert min(found) >= dt.date(2023, 6, 1)
    series = defaultdict(list)
    for r in forecast.model_frame(rows).collect():
        series[r.ticker].append(r)
    dates = defaultdict(list)
    for r in rows.select("ticker", "date").collect():
        dates[r.ticker].append(r.date)
    following = {(t, a): b for t, d in dates.items() for a, b in itertools.pairwise(sorted(d))}
    usable = [(following.get((r.ticker, r.date)), r) for rs in series.values() for r in rs if r.next_day_return is not None]
    for month in (min(found), max(found)):
        past = [r for known, r in usable if known < month]
        own = [r for _, r in usable if r.date.replace(day=1) == month]
        assert (found[month].learned_from, found[month].forecasts) == (len(past), len(own))

        def matrix(rs):
            return np.array([[1.0, *[r[f] for f in forecast.FEATURES]] for r in rs]), np.array([r.next_day_return for r in rs])

        (x, y), (x_own, y_own) = matrix(past), matrix(own)
        error = ((x_own @ np.linalg.lstsq(x, y, rcond=None)[0] - y_own) ** 2).mean()
        assert found[month].model_error == pytest.approx(error, rel=1e-4)
        assert found[month].zero_error == pytest.approx((y_own**2).mean())
    earlier = forecast.monthly_errors(rows.where("date < '2024-03-01'"), "2023-06-15").collect()
    assert all(tuple(r) == pytest.approx(tuple(found[r.month])) for r in earlier[:-1])
