"""Listing pages: HTML table rows and the cleaned company list."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import constituents
from marketlens.sources.listing import first_table_rows, html_table_rows
from tests.builders import PAGES_SCHEMA, listing_html, ts

# Made-up company rows for the tests.
ROW_A = ['<a href="/q?s=A">A</a>\n', "Alpha &amp; Sons", "Financials", "Banks", "Port Alder, Ohio",
         "2007-05-08", "0001", "2004<sup>[13]</sup>"]
ROW_B = ["BRK.B", "Bora, Inc.", "Energy", "Oil", "Dublin, Ireland", "", "0002", "1885/1890"]
ROW_C = ["CZ", "&#268;esk&#225; V&#253;roba", "", "Glass", "Prague", "1999-01-01", "0003", "c. 1850"]


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_first_table_text():
    rows = first_table_rows(listing_html([ROW_A, ROW_B, ROW_C]))
    assert rows[0][0] == "Symbol" and len(rows) == 4
    assert rows[1][0] == "A" and rows[1][1] == "Alpha & Sons" and rows[1][7] == "2004[13]"
    assert rows[3][1] == "Česká Výroba"
    assert rows[2][5] == ""


def test_missing_end_tags_and_no_table():
    html = "<table><tr><th>Symbol<th>Security<tr><td>X<td>Xeno  Corp</table>"
    assert first_table_rows(html) == [["Symbol", "Security"], ["X", "Xeno  Corp"]]
    assert first_table_rows("<html><h1>429</h1></html>") is None
    assert first_table_rows(None) is None


def test_html_table_rows(spark):
    df = pages(spark, [
        (1, "u1", dt.date(2024, 3, 1), ts("2024-03-01 10:00:00"), listing_html([ROW_A, ROW_B])),
        (2, "u2", dt.date(2024, 3, 1), ts("2024-03-01 10:00:01"), "<html><h1>429</h1></html>"),
    ])
    out = html_table_rows(df).orderBy("page_id", "row_no").collect()
    assert [(r.page_id, r.row_no) for r in out] == [(1, 1), (1, 2)]
    assert out[0].cells["Security"] == "Alpha & Sons"
    assert out[1].cells["Date added"] == ""


def test_clean_constituents_rules(spark):
    newer = [ROW_A[:1] + ["Alpha New"] + ROW_A[2:], ROW_C]
    df = pages(spark, [
        (1, "u1", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), listing_html([ROW_A])),
        (2, "u2", dt.date(2024, 6, 1), ts("2024-06-01 09:00:00"), listing_html([ROW_A, ROW_B])),
        (3, "u3", dt.date(2024, 6, 1), ts("2024-06-01 10:00:00"), listing_html(newer)),
        (4, "u4", dt.date(2024, 6, 1), ts("2024-06-01 11:00:00"), "<html>busy</html>"),
    ])
    out = {r.ticker: r.asDict() for r in constituents.clean_constituents(df).collect()}
    assert sorted(out) == ["A", "BRK-B", "CZ"]
    assert out["A"]["company"] == "Alpha New"
    assert out["A"]["founded_year"] == 2004 and out["A"]["location"] == "Ohio"
    assert out["BRK-B"]["date_added"] is None and out["BRK-B"]["founded_year"] == 1885
    assert out["BRK-B"]["location"] == "Ireland" and out["BRK-B"]["company"] == "Bora, Inc."
    assert out["CZ"]["sector"] is None and out["CZ"]["founded_year"] is None
    assert out["CZ"]["location"] == "Prague"


def test_older_header_spelling(spark):
    header = ["Symbol", "Security", "GICS Sector", "GICS Sub-Industry", "Headquarters Location", "Date Added",
              "CIK", "Founded"]
    df = pages(spark, [(1, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), listing_html([ROW_A], header))])
    assert constituents.clean_constituents(df).first().date_added == "2007-05-08"


def test_same_page_twice_keeps_later_fetch(spark):
    html = listing_html([ROW_A])
    df = pages(spark, [
        (5, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), html),
        (6, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), html),
    ])
    assert constituents.clean_constituents(df).count() == 1


def test_repeated_ticker_in_one_page_fails(spark):
    df = pages(spark, [(1, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), listing_html([ROW_A, ROW_A]))])
    with pytest.raises(Exception, match="repeated ticker"):
        constituents.clean_constituents(df).collect()


def test_latest_snapshot_without_table_fails(spark):
    df = pages(spark, [
        (1, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), listing_html([ROW_A])),
        (2, "u", dt.date(2024, 2, 1), ts("2024-02-01 00:00:00"), "<html>error</html>"),
    ])
    with pytest.raises(ValueError, match="no page"):
        constituents.clean_constituents(df)


def test_snapshots_per_date(spark):
    df = pages(spark, [
        (1, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), listing_html([ROW_A])),
        (2, "u", dt.date(2024, 2, 1), ts("2024-02-01 00:00:00"), listing_html([ROW_A, ROW_B])),
        (3, "u", dt.date(2024, 3, 1), ts("2024-03-01 00:00:00"), "<html>error</html>"),
    ])
    out = constituents.snapshot_constituents(df).groupBy("snapshot_date").count().orderBy("snapshot_date")
    assert [(r[0], r[1]) for r in out.collect()] == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 2)]


def test_real_pages_give_unique_tickers(spark, sf_mid):
    from marketlens.plans import base

    c = base.companies(spark, sf_mid)
    assert c.count() == c.select("ticker").distinct().count() > 0
    assert c.where(F.col("ticker").contains(".")).count() == 0
