"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.schemas import PRICES

BARS_SCHEMA = (
    "fetch_id bigint, date date, ticker string, open double, high double, low double, close double, "
    "adj_close double, volume double, fetched_at timestamp_ntz"
)
REQUESTS_SCHEMA = (
    "fetch_id bigint, run_id bigint, run_started_at timestamp_ntz, mode string, set_name string, "
    "ticker string, start_date date, end_date date, requested_at timestamp_ntz"
)
PAGES_SCHEMA = "page_id bigint, url string, snapshot_date date, fetched_at timestamp_ntz, html string"
SETS_SCHEMA = "set_id bigint, set_name string, tickers array<string>, updated_at timestamp_ntz"
COMPARE_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, metric string, ticker1 string, ticker2 string, start_date date"
)

D0 = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def price_rows(spark: SparkSession, ticker: str, opens, closes, start: int = 0) -> DataFrame:
    """One bar per consecutive day; high and low bracket open and close."""
    rows = []
    for i, (o, c) in enumerate(zip(opens, closes)):
        hi = None if o is None or c is None else max(o, c) + 1.0
        lo = None if o is None or c is None else min(o, c) - 1.0
        rows.append((day(start + i), ticker, o, hi, lo, c, 100.0))
    return spark.createDataFrame(rows, PRICES)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write the given raw tables as ``<folder>/<name>.parquet``."""
    schemas = {
        "quote_bars": BARS_SCHEMA,
        "quote_requests": REQUESTS_SCHEMA,
        "listing_pages": PAGES_SCHEMA,
        "ticker_sets": SETS_SCHEMA,
        "compare_requests": COMPARE_SCHEMA,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


HEADER = ["Symbol", "Security", "GICS Sector", "GICS Sub-Industry", "Headquarters Location", "Date added",
          "CIK", "Founded"]


def listing_html(rows: list[list[str]], header: list[str] = HEADER, extra_table: bool = True) -> str:
    """A listing page: the constituents table, then a changes table."""
    head = "".join(f"<th>{h}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>\n" for r in rows)
    changes = (
        "<h2>Changes</h2><table><tr><th>Date</th><th>Added</th></tr><tr><td>2024-01-01</td><td>ZZZ</td></tr></table>"
        if extra_table else ""
    )
    return f"<html><body><p>List</p><table><tbody><tr>{head}</tr>\n{body}</tbody></table>{changes}</body></html>"
