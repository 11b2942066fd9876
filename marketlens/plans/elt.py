"""The whole load: companies, deliveries, validation, the price table,
enrichment and checks, restartable against one warehouse folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.functions.schemas import ENRICHED_COLUMNS
from marketlens.operators import constituents
from marketlens.plans import base, refresh
from marketlens.session import fresh_folder
from marketlens.sinks import tables
from marketlens.sinks.store import TableStore
from marketlens.sources import quotes
from marketlens.sources.tables import files_state, read_table

log = logging.getLogger("marketlens")

LEDGER = "loaded_runs"


def deliveries(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Each request's run and number of delivered bars; only the bars' ``fetch_id`` is read."""
    delivered = bars.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("bars"))
    return requests.select("fetch_id", "run_id", "run_started_at").join(delivered, "fetch_id", "left").fillna(0, ["bars"])


def pending_runs(delivered: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Runs with more delivered bars than when they were last loaded, and runs
    never loaded, with their start time and number of bars."""
    runs = delivered.groupBy("run_id").agg(F.max("run_started_at").alias("run_started_at"), F.sum("bars").alias("bars"))
    if ledger is None:
        return runs
    loaded = ledger.select("run_id", F.col("bars").alias("loaded"))
    return runs.join(loaded, "run_id", "left").where("loaded is null or bars > loaded").drop("loaded")


def load_runs(spark: SparkSession, store: TableStore, bars: DataFrame, requests: DataFrame) -> dict:
    """Validate and upsert every run that the ledger lacks or that has received
    bars since it was loaded.

    The latest-version rule is a maximum, so upserting the pending runs one
    by one in start order and upserting them together give the same table;
    they are merged in one job.  The pending bars are validated in one pass and
    staged; bad ones then go to the quarantine of their run, the others into the price
    table.  That table is committed before the ledger, so a stop in between only makes
    the next start merge those runs again, which changes nothing.
    """
    ledger = store.read(LEDGER)
    # Stored, so the steps below and the ledger agree on what was there.
    folder = fresh_folder(spark, "load")
    deliveries(requests, bars).write.parquet(f"{folder}/deliveries")
    delivered = spark.read.parquet(f"{folder}/deliveries")
    pending_runs(delivered, ledger).write.parquet(f"{folder}/pending")
    pending = spark.read.parquet(f"{folder}/pending")
    report = {"pending_runs": pending.count(), "missing_tickers": delivered.where("bars = 0").count()}
    if report["pending_runs"] == 0:
        log.info("load: no pending runs")
        return report

    pending_flag = pending.select("run_id", F.lit(True).alias("_pending"))
    # Bars without a request belong to no run; they go to the NULL-run partition.
    staged = (
        quotes.conform_quotes(bars, requests, keep_run=True)
        .join(pending_flag, "run_id", "left")
        .where(F.col("_pending").isNotNull() | F.col("run_id").isNull())
        .drop("_pending")
    )
    staged.write.parquet(f"{folder}/bars")
    staged = spark.read.schema(staged.schema).parquet(f"{folder}/bars")

    bad = staged.where(F.col("problem").isNotNull()).drop("fetched_at")
    counts = bad.groupBy("problem").count().collect()
    report["quarantined"] = dict.fromkeys(quotes.PROBLEMS, 0) | {r["problem"]: r["count"] for r in counts}
    if counts:
        (
            bad.hint("rebalance", "run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(f"{store.root}/quarantine")
        )
    report["upsert"] = tables.upsert_prices(store, staged.where(quotes.is_in_range()))

    kept = pending if ledger is None else ledger.join(pending, "run_id", "left_anti").unionByName(pending)
    store.replace(LEDGER, kept)
    return report


def checks(store: TableStore) -> dict:
    """The load log of the enriched table: stored rows, rows with a missing sector and
    the yearly summary, from one pass over it."""
    years = (
        tables.read_enriched(store)
        .groupBy(C.calendar_year("date").alias("year"))
        .agg(F.avg("close").alias("avg_price"), F.count(F.lit(1)).alias("count"), F.count_if(C.is_blank("sector")).alias("blank"))
        .orderBy("year")
        .collect()
    )
    return {
        "stored_rows": sum(r["count"] for r in years),
        "missing_sector_rows": sum(r["blank"] for r in years),
        "yearly_summary": [{k: r[k] for k in ("year", "avg_price", "count")} for r in years],
    }


def run_flow(spark: SparkSession, source_dir: str, warehouse: str) -> dict:
    """Run the load against ``warehouse``; a failed step raises and leaves
    the tables of the previous run current."""
    store = TableStore(spark, warehouse)
    source = files_state(spark, source_dir, base.ENRICHED_FROM)
    pages = read_table(spark, source_dir, "listing_pages")
    bars = read_table(spark, source_dir, "quote_bars")
    requests = read_table(spark, source_dir, "quote_requests")

    report = {"companies": tables.replace_companies(store, constituents.clean_constituents(pages))}
    report["load"] = load_runs(spark, store, bars, requests)
    # Enrichment runs only after the load above returned without error.
    refresh.refresh(store, source)
    report["checks"] = checks(store) | {"missing_tickers": report["load"]["missing_tickers"]}
    log.info("run_elt: %s", report)
    return report


def run_elt(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the whole flow and return the final ``tickers_data``."""
    warehouse = warehouse or fresh_folder(spark, "elt")
    run_flow(spark, source_dir, warehouse)
    return tables.read_enriched(TableStore(spark, warehouse)).select(*ENRICHED_COLUMNS)
