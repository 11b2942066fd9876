"""Jobs that store the keyed tables: prices, companies, enriched bars.

The company list is a whole-table version in a :class:`TableStore`.  Prices and
enriched bars are partitioned by month: a write puts the months it changes into a
new folder and then switches one small file that lists the current folders.  Months in
which a load only brings other tickers keep their files and get further ones.  For the
enriched bars that file also says which price folders and company list they were
computed from, so a later run knows what has changed since.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.schemas import COMPANIES, ENRICHED, ENRICHED_COLUMNS, STORED_PRICES
from marketlens.operators import versions
from marketlens.sinks import fs
from marketlens.sinks.store import TableStore

log = logging.getLogger("marketlens")


def reject_null_keys(rows: DataFrame, keys: tuple[str, ...] = ("date", "ticker")) -> DataFrame:
    """Fail the job (lazily, inside the write) when a key column is NULL."""
    missing = None
    for k in keys:
        test = F.col(k).isNull()
        missing = test if missing is None else (missing | test)
    guard = F.when(missing, F.raise_error(F.lit("batch holds a NULL key; nothing was written")))
    return rows.withColumn(keys[-1], F.coalesce(guard.cast(rows.schema[keys[-1]].dataType), F.col(keys[-1])))


PRICES_NAME, ENRICHED_NAME, FEATURES_NAME = "tickers_prices", "tickers_data", "tickers_features_by_month"
PERIOD = "month"


def _month() -> F.Column:
    return F.date_trunc("month", F.col("date")).cast("date")


class Months(NamedTuple):
    """What a table partitioned by month consists of at present."""

    number: int
    #: Folders of each month.
    folders: dict[str, list[str]]
    #: What the rows were computed from, if that was noted.
    built_from: dict | None


def current_months(store: TableStore, name: str) -> Months:
    folder = f"{store.root}/{name}/current"
    numbers = [int(n[:-5]) for n in fs.list_names(store.spark, folder) if n.endswith(".json")]
    if not numbers:
        return Months(0, {}, None)
    found = json.loads(fs.read_text(store.spark, f"{folder}/{max(numbers):08d}.json"))
    # Older tables list only their folders.
    return Months(max(numbers), found.get("folders", found), found.get("built_from"))


def _switch(store: TableStore, name: str, months: Months) -> None:
    """Make ``months`` current, unless another writer has changed the table since they were read."""
    root, draft = f"{store.root}/{name}", f"{store.root}/{name}/drafts/{uuid.uuid4().hex}.json"
    fs.write_text(store.spark, draft, json.dumps({"folders": months.folders, "built_from": months.built_from}))
    fs.make_folder(store.spark, f"{root}/current")
    if not fs.rename(store.spark, draft, f"{root}/current/{months.number + 1:08d}.json"):
        raise RuntimeError(f"another writer changed {name} meanwhile; repeat this write")


def read_months(store: TableStore, name: str, only: Iterable[str] | None = None) -> DataFrame | None:
    """The stored rows (of ``only`` some months, such as ``month=2024-01-01``), or None
    without any.  Filters on ``month`` prune whole partitions."""
    folders = current_months(store, name).folders
    return read_folders(store, name, folders if only is None else {m: folders[m] for m in set(only) & folders.keys()})


def read_folders(store: TableStore, name: str, folders: dict[str, list[str]]) -> DataFrame | None:
    """The rows in some folders of each month, or None without any."""
    data, writes = f"{store.root}/{name}/data", {}
    for month, found in folders.items():
        for write in found:
            writes.setdefault(write, set()).add(month)
    if not writes:
        return None
    # One path for each write, however many months it has: those that it doesn't hold any more are pruned.
    rows = store.spark.read.option("basePath", data).parquet(*[f"{data}/{write}" for write in sorted(writes)])
    wanted = F.lit(False)
    for write, held in writes.items():
        dates = [F.lit(month.removeprefix(f"{PERIOD}=")).cast("date") for month in sorted(held)]
        wanted = wanted | ((F.col("write") == write.removeprefix("write=")) & F.col(PERIOD).isin(*dates))
    return rows.where(wanted).drop("write")


def read_prices(store: TableStore, only: Iterable[str] | None = None) -> DataFrame:
    """The stored price table with its version columns; empty before the first load."""
    found = read_months(store, PRICES_NAME, only)
    return store.spark.createDataFrame([], STORED_PRICES) if found is None else found


def read_enriched(store: TableStore, only: Iterable[str] | None = None) -> DataFrame:
    """The stored enriched bars; empty before they are first computed."""
    found = read_months(store, ENRICHED_NAME, only)
    return store.spark.createDataFrame([], ENRICHED) if found is None else found.select(*ENRICHED_COLUMNS, PERIOD)


def _write_folder(store: TableStore, name: str, rows: DataFrame, gather: bool = True) -> tuple[str, list[str]]:
    """Write ``rows`` by month into a new folder; its name and the months in it.

    With ``gather`` a month's rows are moved into one file, or a few.  Without, each task
    writes its own rows of every month, which spares moving rows that lie well already.
    """
    data, write = f"{store.root}/{name}/data", f"write={uuid.uuid4().hex}"
    rows = rows.withColumn(PERIOD, _month())
    ordered = (rows.hint("rebalance", PERIOD) if gather else rows).sortWithinPartitions(PERIOD, "ticker", "date")
    ordered.write.partitionBy(PERIOD).parquet(f"{data}/{write}")
    return write, [n for n in fs.list_names(store.spark, f"{data}/{write}") if n.startswith(f"{PERIOD}=")]


def _write_months(store: TableStore, name: str, rows: DataFrame, count_as: str, replaced: Iterable[str] | None = None,
                  built_from: dict | None = None, gather: bool = True) -> dict:
    """Write ``rows`` by month into a new folder, then make it current.

    The rows take the place of the whole table or, if given, of the ``replaced`` months;
    other months keep their rows.  Nothing that is current is touched: the switch is one small file,
    renamed into place, so a write that fails at any point leaves the old table and
    can be repeated.  Superseded folders stay for running
    readers; :func:`superseded_folders` lists them.
    """
    current = current_months(store, name)
    write, written = _write_folder(store, name, rows, gather)
    months = {} if replaced is None else {m: folders for m, folders in current.folders.items() if m not in set(replaced)}
    months |= {month: [*months.get(month, []), write] for month in written}
    _switch(store, name, Months(current.number, months, built_from))
    # The files' footers hold their numbers of rows.
    return {count_as: store.spark.read.parquet(f"{store.root}/{name}/data/{write}").count() if written else 0}


def shared_months(store: TableStore, name: str, rows: DataFrame) -> list[str]:
    """Months in which the table and ``rows`` both hold bars of some ticker.  In all others no key can be in both."""
    theirs = rows.select(_month().alias(PERIOD), "ticker").distinct()
    # One entry for each month of the calendar at most, here and below.
    stored = read_months(store, name, [f"{PERIOD}={row[0]}" for row in theirs.select(PERIOD).distinct().collect()])
    if stored is None:
        return []
    both = stored.select(PERIOD, "ticker").distinct().join(theirs, [PERIOD, "ticker"], "left_semi")
    return [f"{PERIOD}={row[0]}" for row in both.select(PERIOD).distinct().collect()]


def superseded_folders(store: TableStore, name: str) -> list[str]:
    """Folders of a table that are current no more.  Their owner may delete them once no
    job reads or writes the table."""
    current, data = current_months(store, name), f"{store.root}/{name}/data"
    used = {f"{write}/{month}" for month, writes in current.folders.items() for write in writes}
    return [
        f"{data}/{write}/{month}"
        for write in fs.list_names(store.spark, data) if write.startswith("write=")
        for month in fs.list_names(store.spark, f"{data}/{write}")
        if month.startswith(f"{PERIOD}=") and f"{write}/{month}" not in used
    ]


def upsert_prices(store: TableStore, batch: DataFrame) -> dict:
    """Merge a batch of delivered bars into the price table.

    ``batch`` holds the price columns plus ``fetched_at`` and ``fetch_id``.
    The table is partitioned by month.  Only months that hold bars of the batch's
    tickers are read, merged and rewritten, so a daily load rewrites the current
    month, not the whole history, and the history of a new ticker goes into further
    files.  The table is created when missing; a NULL
    key rejects the whole batch before anything is replaced; rerunning a
    batch leaves the table unchanged, because the latest-version rule is a
    maximum.

    Bars are spread by ranges of month and ticker before their versions are merged, so
    they move once and lie as they are written.
    """
    rows = reject_null_keys(batch.select(*versions.STORED_PRICE_COLUMNS))
    shared = shared_months(store, PRICES_NAME, rows)
    if shared:
        rows = read_months(store, PRICES_NAME, shared).select(*rows.columns).unionByName(rows)
    ranges = rows.withColumn(PERIOD, _month()).repartitionByRange(PERIOD, "ticker", "date")
    merged = versions.latest_versions(ranges, PERIOD)
    metrics = _write_months(store, PRICES_NAME, merged, "rows_written", shared, gather=False)
    log.info("upsert %s: %s", PRICES_NAME, metrics)
    return metrics


def replace_prices(store: TableStore, rows: DataFrame) -> dict:
    """Replace the whole price table with ``rows`` (repeats kept) in one
    write, clustered by month, ticker and date."""
    metrics = _write_months(store, PRICES_NAME, rows, "rows_loaded")
    log.info("reload %s: %s", PRICES_NAME, metrics)
    return metrics


def append_prices(store: TableStore, rows: DataFrame) -> dict:
    """Append rows to the price table without any key check (later files of a reload)."""
    metrics = _write_months(
        store, PRICES_NAME, rows.select(*[c for c in versions.STORED_PRICE_COLUMNS if c in rows.columns]), "rows_appended", replaced=[]
    )
    return metrics


def register_views(store: TableStore) -> list[str]:
    """Expose the stored tables as temporary views for SQL users."""
    companies = store.read("tickers_info")
    found = {
        PRICES_NAME: read_prices(store),
        ENRICHED_NAME: read_enriched(store),
        "tickers_info": store.spark.createDataFrame([], COMPANIES) if companies is None else companies,
    }
    for name, table in found.items():
        table.createOrReplaceTempView(name)
    return list(found)


def replace_enriched(store: TableStore, enriched: DataFrame, built_from: dict | None = None, name: str = ENRICHED_NAME,
                     gather: bool = True) -> dict:
    """Replace the enriched table, or another one by ticker and date, as a whole.  In each month, files are sorted by
    ticker, and so by sector too, as a ticker has one sector.  Without ``gather`` rows are written where they lie."""
    metrics = _write_months(store, name, enriched, "stored_rows", built_from=built_from, gather=gather)
    log.info("replace %s: %s", name, metrics)
    return metrics


def renew_rows(store: TableStore, name: str, renewed: DataFrame, built_from: dict) -> DataFrame:
    """Add the ``renewed`` rows or put them in place of those with their ``(ticker, date)``,
    and return them as stored.

    They are written once, where they lie.  Of the months that hold other rows of their
    tickers, the rows that stay are written too; all other files are left as they are.
    """
    current = current_months(store, name)
    write, written = _write_folder(store, name, renewed, gather=False)
    if not written:
        _switch(store, name, current._replace(built_from=built_from))
        return store.spark.createDataFrame([], renewed.schema)
    new = read_folders(store, name, {month: [write] for month in written})
    months, shared = dict(current.folders), shared_months(store, name, new)
    if shared:
        kept = read_months(store, name, shared).join(new.select("ticker", "date"), ["ticker", "date"], "left_anti")
        rest, left = _write_folder(store, name, kept.select(*renewed.columns))
        months |= {month: [rest] if month in left else [] for month in shared}
    months |= {month: [*months.get(month, []), write] for month in written}
    _switch(store, name, Months(current.number, months, built_from))
    return new.select(*renewed.columns)


def replace_companies(store: TableStore, companies: DataFrame, name: str = "tickers_info") -> dict:
    """Write the company list keyed by ticker, sorted by it."""
    path = store.replace(name, companies.sortWithinPartitions("ticker"))
    return {"path": path, "companies": store.spark.read.parquet(path).count()}
