"""Physical plans over a stored price table: shuffles, pushdown and the
absence of Python where none is needed."""

from __future__ import annotations

import pytest

from marketlens.operators import indicators
from marketlens.plans import base, charts, market
from marketlens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "prices")
    base.price_table(spark, sf_small).write.parquet(path)
    return spark.read.parquet(path)


def test_indicators_shuffle_once_without_python(stored):
    text = plan_text(indicators.add_stored_indicators(stored))
    assert text.count("Exchange hashpartitioning(ticker") == 1
    assert text.count("Exchange") == 1
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsIn"):
        assert python_node not in text


def test_features_reuse_the_window_shuffle(stored):
    text = plan_text(market.features(stored))
    assert text.count("Exchange") == 1
    assert "FlatMapGroupsInArrow" in text


def test_history_pushes_ticker_into_scan(stored):
    df = market.history(indicators.add_stored_indicators(stored), ticker="^MKTX", start_date="2020-01-01")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ticker,^MKTX)" in text
    # The date filter stays above the window so indicators see all history.
    assert "GreaterThanOrEqual(date" not in text.split("Window")[-1]


def test_comparison_folds_without_second_shuffle(spark, stored, sf_small):
    requests = read_table(spark, sf_small, "compare_requests")
    df = charts.compare(requests, indicators.add_stored_indicators(stored))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    head = final.split("BroadcastHashJoin")[0]
    assert "Exchange" not in head


def test_comparison_of_many_requests_moves_no_answers(spark, stored, sf_small):
    requests = read_table(spark, sf_small, "compare_requests")
    # No table is small enough for Spark to send it to every task by itself, as with a long request log.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = charts.compare(requests, indicators.add_stored_indicators(stored))
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in final and "Exchange" not in final.split("BroadcastHashJoin")[0]


def test_enriched_bars_move_once_for_versions_and_indicators(spark, sf_small):
    text = plan_text(base.enriched(spark, sf_small))
    # Above the merged versions of refetched tickers there is one shuffle only.
    assert "Union" in text and text.split("Union")[0].count("Exchange") == 1
    merged = base.prices_by_ticker(spark, sf_small)
    assert merged.exceptAll(base.price_table(spark, sf_small)).count() == 0
    assert merged.count() == base.price_table(spark, sf_small).count()
