"""Exports and readers: round trips through written files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.schemas import COMPANIES
from marketlens.sinks import files
from marketlens.sources import files as readers
from marketlens.sources import quotes
from tests.builders import day, price_rows, ts


def data_files(folder, suffix):
    return [f for f in os.listdir(folder) if f.endswith(suffix)]


def test_price_csv_rounds_and_reads_back(spark, workdir):
    prices = spark.createDataFrame(
        [(day(0), "A", 123456789.0, 1234565.0, 100.0625, None, 25.399999618530273)],
        "date date, ticker string, open double, high double, low double, close double, volume double",
    )
    files.write_price_csv(prices, f"{workdir}/r")
    files.write_price_csv(prices, f"{workdir}/x", round_values=False)
    r = files.read_price_csv(spark, f"{workdir}/r").first()
    assert (r.open, r.high, r.low, r.close, r.volume) == (123457000.0, 1234560.0, 100.062, None, 25.4)
    assert tuple(files.read_price_csv(spark, f"{workdir}/x").first()) == tuple(prices.first())
    texts = [open(os.path.join(f"{workdir}/r", n), encoding="utf-8").read() for n in data_files(f"{workdir}/r", ".csv")]
    assert all(t.splitlines()[0] == "date,ticker,open,high,low,close,volume" for t in texts)
    assert any(t.splitlines()[1:] and t.splitlines()[1].startswith("2024-01-01,A,") for t in texts)


def test_chunks_hold_at_most_chunk_rows(spark, workdir):
    # Four partitions, the first of them empty.
    prices = price_rows(spark, "A", [1.0] * 6, [2.0] * 6).repartition(4).where("ticker = 'A'")
    files.write_chunks(prices, f"{workdir}/c", chunk=3)
    names = data_files(f"{workdir}/c", ".csv")
    assert len(names) == 2
    for name in names:
        lines = open(os.path.join(f"{workdir}/c", name), encoding="utf-8").read().splitlines()
        assert 1 < len(lines) <= 4
    assert files.read_price_csv(spark, f"{workdir}/c").count() == 6


def test_sample_is_one_file_of_first_rows(spark, workdir):
    prices = price_rows(spark, "B", [1.0] * 5, [2.0] * 5).unionByName(price_rows(spark, "A", [1.0] * 5, [2.0] * 5))
    files.write_sample(prices.repartition(4), f"{workdir}/s", n=7)
    assert len(data_files(f"{workdir}/s", ".csv")) == 1
    got = [(r.ticker, r.date) for r in files.read_price_csv(spark, f"{workdir}/s").collect()]
    assert got == [("A", day(i)) for i in range(5)] + [("B", day(0)), ("B", day(1))]


def test_partitions_and_retention(spark, workdir):
    prices = price_rows(spark, "A", [1.0] * 200, [2.0] * 200)
    path = f"{workdir}/p"
    written = files.write_by_period(prices, path, "month")
    months = sorted(n for n in os.listdir(path) if n.startswith("period="))
    assert [w.rsplit("/", 1)[1] for w in written] == months
    assert months[0] == "period=2024-01-01" and len(months) == 7
    kept_before = os.listdir(os.path.join(path, "period=2024-07-01"))
    gone = files.drop_expired_months(spark, written, dt.date(2024, 7, 18), days=60)
    assert [g.rsplit("/", 1)[1] for g in gone] == ["period=2024-01-01", "period=2024-02-01", "period=2024-03-01",
                                                   "period=2024-04-01"]
    assert os.listdir(os.path.join(path, "period=2024-07-01")) == kept_before
    back = files.read_by_period(spark, path)
    assert back.agg(F.min("date")).first()[0] == dt.date(2024, 5, 1)
    with pytest.raises(ValueError):
        files.period_of("week")


def test_constituents_csv_round_trip(spark, workdir):
    # Made-up company rows with commas, quotes, line breaks and non-ASCII text.
    rows = [("A", 'Alpha, "Best" Inc.', "Energy", "Ohio", 1990, "2001-01-01"),
            ("CZ", "Česká\nVýroba", None, "Prague", None, None)]
    df = spark.createDataFrame(rows, COMPANIES)
    df.write.options(header="true", escape='"', encoding="UTF-8").csv(f"{workdir}/c")
    back = sorted(tuple(r) for r in readers.read_constituents_csv(spark, f"{workdir}/c").collect())
    assert back == sorted(rows)


def test_columns_bind_by_header_name(spark, workdir):
    with open(f"{workdir}/swapped.csv", "w", encoding="utf-8") as fh:
        fh.write("date_added,ticker,extra,founded_year,company,sector,location\n2001-01-01,A,x,1990,Alpha,Energy,Ohio\n")
    r = readers.read_constituents_csv(spark, f"{workdir}/swapped.csv").first()
    assert tuple(r) == ("A", "Alpha", "Energy", "Ohio", 1990, "2001-01-01")


def test_price_cache_falls_back_to_default(spark, workdir):
    prices = price_rows(spark, "A", [1.0] * 3, [2.0] * 3).unionByName(price_rows(spark, "B", [1.0], [2.0]))
    prices.write.options(header="true").csv(readers.price_cache_path(workdir))
    wanted = spark.createDataFrame([("A",)], "ticker string")
    got = readers.scan_price_cache(spark, workdir, wanted, start_year=2024, start="2024-01-01", end="2024-02-01")
    assert sorted(r.ticker for r in got.collect()) == ["A", "A", "A"]
    assert readers.scan_price_cache(spark, workdir, wanted, start_year=2025).count() == 0


def test_landed_files_skip_other_suffixes(spark, workdir):
    prices = price_rows(spark, "A", [1.0] * 4, [2.0] * 4)
    folder = f"{workdir}/landed"
    prices.repartition(2).write.parquet(folder)
    spark.createDataFrame([("x",)], "note string").write.mode("append").json(folder)
    assert readers.scan_landed(spark, folder, "parquet").count() == 4
    with pytest.raises(ValueError, match="unsupported"):
        readers.scan_landed(spark, folder, "json")


def test_unpivot_keeps_missing_rows_and_dotted_tickers(spark):
    cells = [("0700.HK", "Close", 1.5), ("0700.HK", "Open", float("nan")), ("B", "Close", None), ("B", "Adj Close", 2.0)]
    frames = spark.createDataFrame(
        [(1, 7, ts("2024-01-02 00:00:00"), day(0), cells)],
        "line_id long, frame_id long, downloaded_at timestamp_ntz, date date, "
        "cells array<struct<ticker: string, field: string, value: double>>",
    )
    out = sorted(tuple(r)[2:] for r in quotes.unpivot_quotes(frames).collect())
    assert out == [(day(0), "0700.HK", None, None, None, 1.5, None), (day(0), "B", None, None, None, None, None)]


def test_csv_keeps_outer_white_space_of_tickers(spark, workdir):
    prices = price_rows(spark, " B ", [1.0], [2.0]).union(price_rows(spark, "B", [1.0], [2.0]))
    for name, write in (("cache", files.write_price_csv), ("chunks", files.write_chunks), ("sample", files.write_sample)):
        write(prices, f"{workdir}/{name}")
        assert sorted(r.ticker for r in files.read_price_csv(spark, f"{workdir}/{name}").collect()) == [" B ", "B"]


def test_large_csv_files_are_split_unless_fields_break_lines(spark, workdir):
    line = '2024-01-02,"A ""B"", C",1.0,2.0,0.5,1.5,100.0\n'
    for name, more in (("plain", ""), ("broken", line.replace(", C", ",\nC"))):
        os.makedirs(f"{workdir}/{name}")
        with open(f"{workdir}/{name}/prices.csv", "w", encoding="utf-8") as fh:
            fh.write("date,ticker,open,high,low,close,volume\n" + line * 5000 + more)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000b")
    try:
        plain, broken = (readers.scan_landed(spark, f"{workdir}/{name}", "csv") for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 3 and broken.rdd.getNumPartitions() == 1
        assert [(r.ticker, r.close, r["count"]) for r in plain.groupBy("ticker", "close").count().collect()] == [('A "B", C', 1.5, 5000)]
        assert {r.ticker: r["count"] for r in broken.groupBy("ticker").count().collect()} == {'A "B", C': 5000, 'A "B",\nC': 1}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
