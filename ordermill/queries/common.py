"""Shared query helpers: run ids, cutoff dates and scratch lake staging."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.jobs.gold import build_gold
from ordermill.operators.joins import union_by_name
from ordermill.plans.lineage import path_load_date
from ordermill.schemas import FEEDS
from ordermill.session import run_concurrently
from ordermill.sources.exports import LINE_ARCHIVES, export_path, read_export
from ordermill.sources.lake import GoldTables, Lake
from ordermill.sources.lines import restore_files
from ordermill.sources.volume import by_volume

FIRST_RUN_ID = "run_a"
SECOND_RUN_ID = "run_b"
RUN_TIMESTAMP = datetime(2026, 3, 29, 1, tzinfo=UTC)

# Queries that demonstrate incremental jobs treat loads up to these dates as already processed.
ORDER_HISTORY_END = "2026-03-07"
PRODUCT_HISTORY_END = "2025-12-31"
CURATED_HISTORY_END = "2026-01-15"
DELIVERED_HISTORY_END = "2026-03-21"


def is_loaded_by(cutoff_date: str, load_date: Column | None = None) -> Column:
    """Return whether the load date is null or on or before ``cutoff_date``; never returns null."""
    load_date = F.col("load_date") if load_date is None else load_date
    return load_date.isNull() | (load_date <= cutoff_date)


def read_line_archive(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a feed's archived raw lines."""
    return read_export(spark, folder, LINE_ARCHIVES[feed])


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported bronze orders."""
    return read_export(spark, folder, "bronze_orders")


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported bronze products."""
    return read_export(spark, folder, "bronze_products")


def curated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported curated orders."""
    return read_export(spark, folder, "curated_orders")


def union_feed_reports(build_report: Callable[[str], DataFrame]) -> DataFrame:
    """Union the reports for both feeds, adding a leading ``feed`` column."""
    return union_by_name(
        *(build_report(feed).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS)
    )


def stage_raw_files(
    lake: Lake,
    folder: str,
    feeds: Iterable[str] = tuple(FEEDS),
    due: Column | None = None,
) -> Lake:
    """Restore archived files to the lake's raw folders, optionally filtered by ``due``."""

    def restore_feed(feed: str) -> None:
        archive = read_line_archive(lake.spark, folder, feed)
        restore_files(
            archive if due is None else archive.where(due), lake.path("raw", feed)
        )

    run_concurrently(lake.spark, *(partial(restore_feed, feed) for feed in feeds))
    return lake


def stage_raw_files_in_batches(
    lake: Lake, folder: str, *cutoff_dates: str
) -> Iterator[int]:
    """Stage one batch of files per cutoff date, then the remainder, yielding each batch number."""
    is_staged = F.lit(False)
    cutoff_filters = [
        is_loaded_by(cutoff_date, path_load_date()) for cutoff_date in cutoff_dates
    ]
    for batch_number, is_due in enumerate([*cutoff_filters, F.lit(True)], start=1):
        stage_raw_files(lake, folder, due=is_due & ~is_staged)
        is_staged = is_due
        yield batch_number


def create_lake_with_bronze(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake populated with both exported bronze tables."""
    lake = Lake.scratch(spark)

    def write_bronze_table(feed: str) -> None:
        df = read_export(spark, folder, f"bronze_{feed}")
        lake.table("bronze", feed, df.schema).append(df, by_volume)

    run_concurrently(spark, *(partial(write_bronze_table, feed) for feed in FEEDS))
    return lake


@contextmanager
def scratch_database(lake: Lake) -> Iterator[str]:
    """Create a database and drop it on exit, as a shared catalog would outlive the scratch lake."""
    database_name = f"gold_{uuid.uuid4().hex}"
    lake.spark.sql(
        f"CREATE DATABASE {database_name} LOCATION :path",
        {"path": lake.path("catalog", "db")},
    )
    try:
        yield database_name
    finally:
        lake.spark.sql(f"DROP DATABASE {database_name} CASCADE")


def build_scratch_gold(spark: SparkSession, folder: str) -> GoldTables:
    """Run the gold job on the exported curated orders, writing to a scratch lake."""
    target_paths = (table.path for table in Lake.scratch(spark).gold)
    return build_gold(
        spark, export_path(folder, "curated_orders"), *target_paths, FIRST_RUN_ID
    )
