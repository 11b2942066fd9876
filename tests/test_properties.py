"""Properties checked on generated inputs against brute-force answers."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import indicators, versions
from marketlens.sources.listing import html_table_rows
from marketlens.sources.tables import read_table

STORED = (
    "date date, ticker string, open double, high double, low double, close double, volume double, "
    "fetched_at timestamp_ntz, fetch_id bigint"
)

version_rows = st.lists(
    st.tuples(
        st.integers(0, 3),                     # day
        st.sampled_from(["A", "B", "^C"]),     # ticker
        st.one_of(st.none(), st.integers(-5, 5).map(float)),   # close
        st.integers(0, 4),                     # fetch hour
        st.integers(1, 6),                     # fetch id
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(version_rows)
def test_latest_version_matches_brute_force(spark, rows):
    base = dt.datetime(2024, 5, 1)
    data = [
        (dt.date(2024, 1, 1) + dt.timedelta(days=d), t, 1.0, 2.0, 0.0, c, 1.0, base + dt.timedelta(hours=h), fid)
        for d, t, c, h, fid in rows
    ]
    # Copies must agree: one close per (date, ticker, fetch id, hour).
    seen = {}
    for r in data:
        seen.setdefault((r[0], r[1], r[8], r[7]), r)
    data = list(seen.values())
    expected = {}
    for r in data:
        key = (r[0], r[1])
        if key not in expected or (r[7], r[8]) > (expected[key][7], expected[key][8]):
            expected[key] = r
    got = versions.latest_versions(spark.createDataFrame(data, STORED)).collect()
    assert sorted((r.date, r.ticker, r.close, r.fetch_id) for r in got) == sorted(
        (k[0], k[1], v[5], v[8]) for k, v in expected.items()
    )


closes = st.lists(st.one_of(st.none(), st.integers(1, 50).map(float)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(closes, closes)
def test_stored_indicators_match_brute_force(spark, opens, cls):
    n = min(len(opens), len(cls))
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "T", opens[i], 1.0, 1.0, cls[i], 1.0) for i in range(n)]
    df = spark.createDataFrame(rows, "date date, ticker string, open double, high double, low double, "
                                     "close double, volume double")
    got = indicators.add_stored_indicators(df).orderBy("date").collect()
    for i, r in enumerate(got):
        for width in (7, 30):
            frame = [c for c in cls[max(0, i - width + 1): i + 1] if c is not None]
            want = sum(frame) / len(frame) if frame else None
            assert (r[f"ma_{width}"] is None) == (want is None)
            if want is not None:
                assert abs(r[f"ma_{width}"] - want) < 1e-9
        window = range(max(0, i - 23), i + 1)
        gain = sum(cls[j] - opens[j] for j in window
                   if cls[j] is not None and opens[j] is not None and cls[j] > opens[j])
        downs = [opens[j] - cls[j] for j in window
                 if cls[j] is not None and opens[j] is not None and opens[j] > cls[j]]
        if not downs:
            assert r.rsi is None
        else:
            want = 100 - 100 / (1 + gain / sum(downs))
            assert abs(r.rsi - want) < 1e-9 and 0 <= r.rsi <= 100


def test_table_rows_count_matches_row_tags(spark, sf_mid):
    """Brute force on the stored pages: data rows of the first table equal its
    <tr> tags minus the header row."""
    pages = read_table(spark, sf_mid, "listing_pages")
    expected = {}
    for r in pages.select("page_id", "html").collect():
        start = r.html.find("<table")
        if start < 0:
            continue
        body = r.html[start: r.html.find("</table>", start)]
        expected[r.page_id] = len(re.findall(r"<tr[\s>]", body)) - 1
    got = {r.page_id: r["count"] for r in html_table_rows(pages).groupBy("page_id").count().collect()}
    assert got == {k: v for k, v in expected.items() if v > 0}
    symbols = html_table_rows(pages).select(F.col("cells")["Symbol"].alias("s")).where("s IS NULL").count()
    assert symbols == 0
