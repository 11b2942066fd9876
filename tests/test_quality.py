"""Quality reports against brute-force answers on hand-built rows."""

from __future__ import annotations

import datetime as dt

from marketlens.plans import prices, quality
from tests.builders import day, ts, write_tables


def test_revisions_keep_changed_keys_only(spark):
    rows = [
        (1, 1, day(0), "A", 1.0, 1.0, 1.0, 10.0, 1.0, ts("2024-01-02 00:00:00")),
        (1, 2, day(0), "A", 1.0, 1.0, 1.0, 11.0, 1.0, ts("2024-01-03 00:00:00")),
        (1, 3, day(0), "A", 1.0, 1.0, 1.0, 12.0, 1.0, ts("2024-01-04 00:00:00")),
        (1, 1, day(1), "A", 1.0, 1.0, 1.0, 10.0, 1.0, ts("2024-01-02 00:00:00")),
        (1, 2, day(1), "A", 1.0, 1.0, 1.0, 10.0, 1.0, ts("2024-01-03 00:00:00")),
        (1, 1, day(2), "A", 1.0, 1.0, 1.0, None, 1.0, ts("2024-01-02 00:00:00")),
        (1, 2, day(2), "A", 1.0, 1.0, 1.0, 9.0, 1.0, ts("2024-01-03 00:00:00")),
        (1, 1, day(3), "B", 1.0, 1.0, 1.0, 5.0, 1.0, ts("2024-01-02 00:00:00")),
        (1, 1, day(3), "B", 1.0, 1.0, 1.0, 5.0, 1.0, ts("2024-01-02 00:00:00")),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, fetch_id bigint, date date, ticker string, open double, "
                                     "high double, low double, close double, volume double, fetched_at timestamp_ntz")
    out = sorted(tuple(r)[:5] for r in quality.revisions(df).collect())
    assert out == [("A", day(0), 3, 10.0, 12.0), ("A", day(2), 2, None, 9.0)]


def test_stale(spark):
    prices = spark.createDataFrame([(day(10), "A"), (day(2), "B"), (day(9), "X")], "date date, ticker string")
    companies = spark.createDataFrame([("A", "a", "s"), ("B", "b", "s"), ("C", "c", "s")],
                                      "ticker string, company string, sector string")
    out = sorted((r.ticker, r.days_behind) for r in quality.stale(prices, companies, days=5).collect())
    assert out == [("B", 8), ("C", None)]


def test_membership_changes(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    rows = [(d1, "A", "a", "s"), (d1, "B", "b", "s"), (d2, "A", "a", "s"), (d2, "C", "c", "t"),
            (d3, "A", "a", "s"), (d3, "C", "c", "t"), (d3, "B", "b2", "s")]
    snaps = spark.createDataFrame(rows, "snapshot_date date, ticker string, company string, sector string")
    out = sorted(tuple(r) for r in quality.membership_changes(snaps).collect())
    assert out == [(d2, "B", "left", "b", "s"), (d2, "C", "joined", "c", "t"), (d3, "B", "joined", "b2", "s")]


def test_gaps_follow_the_index_calendar(spark):
    from marketlens.functions.schemas import PRICES

    index_days = [0, 1, 2, 3, 4, 7]
    rows = [(day(d), "^MKTX", 1.0, 1.0, 1.0, 1.0, 1.0) for d in index_days]
    rows += [(day(d), "A", 1.0, 1.0, 1.0, 1.0, 1.0) for d in (1, 2, 7)]
    rows += [(day(d), "C", 1.0, 1.0, 1.0, 1.0, 1.0) for d in range(0, 9)]
    out = sorted((r.ticker, r.date) for r in quality.gaps(spark.createDataFrame(rows, PRICES)).collect())
    assert out == [("A", day(3)), ("A", day(4))]


def test_gaps_find_a_history_s_ends_once(spark):
    from marketlens.functions.schemas import PRICES

    # Looked up inside the filter, they would be searched for again on every day of the calendar.
    plan = quality.gaps(spark.createDataFrame([], PRICES))._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(" in plan and "array_min" not in plan and "array_max" not in plan


def test_repeated_keys_are_counted_in_bounded_parts(spark, workdir):
    run, sent = ts("2024-01-20 00:00:00"), ts("2024-01-20 01:00:00")
    requests = [(n, 1, run, "duckdb", None, "A", day(0), None, run) for n in (1, 2)]
    bars = [(n, day(d), "A", 1.0, 1.0, 1.0, 1.0, None, 1.0, sent) for n, d in ((1, 1), (1, 2), (2, 2), (2, 3), (2, 3), (2, 3))]
    found = prices.key_violations(spark, write_tables(spark, workdir, quote_requests=requests, quote_bars=bars))
    assert sorted((r.date, r.copies) for r in found.collect()) == [(day(2), 2), (day(3), 3)]
    # Keys are dealt out before they are counted, so no task gathers those of a whole file.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan[plan.rindex("HashAggregate(keys=[run_id"):]
