"""Every job on a source whose deliveries have not arrived yet: declared columns, no rows or only what other tables give."""

from __future__ import annotations

import pytest
from marketlens.plans import  forecast, prices, warehouse


@pytest.fixture(scope="module")
def no_bars(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no_bars"))
    for name in ("quote_bars", "quote_requests", "listing_pages", "compare_requests", "ticker_sets"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (rows.limit(0) if name == "quote_bars" else rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_without_bars(spark, no_bars):
    assert {r.row_count for r in warehouse.create_tables(spark, no_bars).where("table_name != 'tickers_info'").collect()} == {0}
    counts = prices.row_counts(spark, no_bars).collect()
    assert counts and {(r.bars_read, r.bars_selected, r.stored_after) for r in counts} == {(0, 0, 0)}
