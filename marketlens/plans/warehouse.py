"""Set up a warehouse of declared tables in Spark's catalog and load it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import versions
from marketlens.plans import base
from marketlens.session import fresh_folder
from marketlens.sinks import catalog


def create_tables(spark: SparkSession, source_dir: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Create the three tables, load them from the raw tables and describe them.

    By default they go to a new namespace.  Running this again with the same names
    changes neither columns nor rows.

    Bars are spread by ranges of ticker before their versions are merged and their
    indicators computed, which keeps that order.  So each table's rows move once, while
    they are still narrow, and only plain scans are sampled for the ranges.
    """
    namespace, root = namespace or f"marketlens_{uuid.uuid4().hex[:12]}", root or fresh_folder(spark, "catalog")
    catalog.create_tables(spark, namespace, root)
    catalog.replace_rows(spark, namespace, "tickers_info", base.companies(spark, source_dir), root)
    bars = base.ingested(spark, source_dir).repartitionByRange("ticker", "date")
    prices = versions.prices(versions.latest_versions(bars)).sortWithinPartitions("ticker", "date")
    catalog.replace_rows(spark, namespace, "tickers_prices", prices, root, clustered=True)
    prices, companies = (spark.table(f"`{namespace}`.{name}") for name in ("tickers_prices", "tickers_info"))
    # A ticker has one sector, so rows in order of ticker and date are in order of sector too.
    enriched = base.enrich(prices.repartitionByRange("ticker"), companies).sortWithinPartitions("ticker", "date")
    catalog.replace_rows(spark, namespace, "tickers_data", enriched, root, clustered=True)
    return catalog.describe_tables(spark, namespace)
