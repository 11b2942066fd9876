"""Delivered bars as a stream.

``quote_bars`` is read with the file stream source; the request and company
tables are static and joined to each micro-batch.  Progress lives in a
checkpoint folder, and every sink write is idempotent (a replayed batch
merges to the same table), so a restart neither loses nor double-counts
bars.  The ``start_*`` functions start a query with any trigger and return
it (a processing-time trigger keeps it running); the ``stream_*`` functions
run with ``availableNow``, which consumes everything present and stops, and
then return the maintained table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.schemas import ENRICHED_COLUMNS
from marketlens.operators import constituents, versions
from marketlens.plans import refresh
from marketlens.session import fresh_folder
from marketlens.sinks import fs, tables
from marketlens.sinks.store import TableStore
from marketlens.sources import quotes
from marketlens.sources.tables import read_table

log = logging.getLogger("marketlens")


def bar_stream(spark: SparkSession, source_dir: str, pattern: str = "quote_bars*.parquet",
               files_per_trigger: int | None = None) -> DataFrame:
    """Bar files landing in ``source_dir`` (names matching ``pattern``), or in its folder
    ``quote_bars.parquet``, as a stream with the schema of the files already there.  A
    micro-batch takes all new files, or ``files_per_trigger`` at most."""
    if fs.is_folder(spark, f"{source_dir}/quote_bars.parquet"):
        source_dir, pattern = f"{source_dir}/quote_bars.parquet", "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(source_dir)


AVAILABLE_NOW = {"availableNow": True}


def _start(query_builder, checkpoint: str, trigger: dict) -> StreamingQuery:
    return query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _upsert(store: TableStore, batch: DataFrame) -> None:
    """Merge a micro-batch, which the merge reads twice."""
    batch = batch.persist()
    try:
        tables.upsert_prices(store, batch)
    finally:
        batch.unpersist()


def start_quote_upsert(spark: SparkSession, source_dir: str, warehouse: str,
                       trigger: dict = AVAILABLE_NOW, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``tickers_prices`` current from the bar stream.

    In-range bars (NaN as NULL) of each micro-batch are merged by the
    latest-version rule, so a delivery that arrives after a newer one for the
    same key does not replace it.
    """
    store = TableStore(spark, warehouse)
    requests = read_table(spark, source_dir, "quote_requests")
    rows = quotes.ingested_bars(bar_stream(spark, source_dir, files_per_trigger=files_per_trigger), requests)

    def merge(batch: DataFrame, epoch: int) -> None:
        _upsert(store, batch)

    return _start(rows.writeStream.foreachBatch(merge), f"{warehouse}/_checkpoint", trigger)


def stream_quote_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Consume the delivered bars present and return the price table."""
    warehouse = warehouse or fresh_folder(spark, "stream_upsert")
    _finish(start_quote_upsert(spark, source_dir, warehouse))
    return versions.prices(tables.read_prices(TableStore(spark, warehouse)))


def start_run_counts(spark: SparkSession, source_dir: str, warehouse: str,
                     trigger: dict = AVAILABLE_NOW, files_per_trigger: int | None = None) -> StreamingQuery:
    """Per run, bars read and bars inside the requested range, kept current
    as deliveries stream in.  Late deliveries still count for their run, so
    the aggregation keeps one state row per run without a watermark; each
    micro-batch's updated runs replace their rows in the ``run_counts``
    table."""
    store = TableStore(spark, warehouse)
    requests = read_table(spark, source_dir, "quote_requests").select(
        "fetch_id", "run_id", "run_started_at", "start_date", "end_date"
    )
    rows = bar_stream(spark, source_dir, files_per_trigger=files_per_trigger).select("fetch_id", "date", "fetched_at").join(requests, "fetch_id")
    counts = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bars_read"),
        F.count_if(F.coalesce(quotes.in_requested_range(), F.lit(False))).alias("bars_selected"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

    def merge(updated: DataFrame, epoch: int) -> None:
        current = store.read("run_counts")
        merged = updated if current is None else current.join(updated.select("run_id"), "run_id", "left_anti").unionByName(updated)
        store.replace("run_counts", merged)

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), f"{warehouse}/_checkpoint", trigger)


def stream_run_counts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Consume the delivered bars present and return the per-run counts."""
    warehouse = warehouse or fresh_folder(spark, "stream_counts")
    _finish(start_run_counts(spark, source_dir, warehouse))
    return TableStore(spark, warehouse).read("run_counts").select(
        "run_id", "bars_read", "bars_selected", "first_fetched_at", "last_fetched_at"
    )


def start_enrich_prices(spark: SparkSession, source_dir: str, warehouse: str,
                        trigger: dict = AVAILABLE_NOW, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``tickers_data`` current from the bar stream.

    Each micro-batch is merged into the price table, of which only the months it
    touches are written.  Then only enriched rows that new or revised bars reach are
    computed and stored (see :mod:`marketlens.plans.refresh`).
    """
    store = TableStore(spark, warehouse)
    requests = read_table(spark, source_dir, "quote_requests")
    pages = read_table(spark, source_dir, "listing_pages")
    tables.replace_companies(store, constituents.clean_constituents(pages))
    rows = quotes.ingested_bars(bar_stream(spark, source_dir, files_per_trigger=files_per_trigger), requests)

    def renew(batch: DataFrame, epoch: int) -> None:
        _upsert(store, batch)
        refresh.refresh(store)

    return _start(rows.writeStream.foreachBatch(renew), f"{warehouse}/_checkpoint", trigger)


def stream_enrich_prices(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Consume the delivered bars present and return the enriched table."""
    warehouse = warehouse or fresh_folder(spark, "stream_enrich")
    _finish(start_enrich_prices(spark, source_dir, warehouse))
    return tables.read_enriched(TableStore(spark, warehouse)).select(*ENRICHED_COLUMNS)


# SQL stating what stream_run_counts returns once every file is consumed.
STREAM_RUN_COUNTS_SQL = """
SELECT r.run_id, count(*) AS bars_read,
       count(*) FILTER (WHERE b.date >= r.start_date
                         AND b.date < coalesce(r.end_date, CAST(r.run_started_at AS DATE))) AS bars_selected,
       min(b.fetched_at) AS first_fetched_at, max(b.fetched_at) AS last_fetched_at
FROM quote_bars AS b JOIN quote_requests AS r ON b.fetch_id = r.fetch_id
GROUP BY r.run_id
"""
