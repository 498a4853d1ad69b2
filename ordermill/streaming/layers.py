"""Incrementally update bronze, silver and gold as files arrive in the upstream layer.

Each stream builder returns a configured writer: choose a trigger and call ``start``.
``checkpoint_dir`` must be on shared storage. On restart, Spark replays the micro-batch that was in
progress when the query stopped, so every batch handler here is idempotent.

The upstream layer is the only state. A batch identifies the load dates or order dates that have
changed, and only those are recomputed. IDs never expire, late rows are never dropped, and files
produced by compacting or rewriting a partition are not double-counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermill.jobs.gold import restate_affected_dates, restate_loads
from ordermill.jobs.ingest import append_once
from ordermill.jobs.silver import merge_loads
from ordermill.plans.lineage import IngestRun
from ordermill.plans.sales import REQUIRED_COLUMNS
from ordermill.schemas import LINEAGE
from ordermill.sources.bronze import read_feeds
from ordermill.sources.frames import distinct_values
from ordermill.sources.lake import GoldTables, SilverTables
from ordermill.sources.lines import stream_lines
from ordermill.sources.table import Table
from ordermill.sources.workspace import cached


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``batch_fn`` with each micro-batch and its ID."""
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(batch_fn)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def bronze_stream(
    source_dir: str,
    bronze: Table,
    run_id: str,
    checkpoint_dir: str,
    **source_options: object,
) -> DataStreamWriter:
    """Ingest each new file under ``source_dir`` once, with the timestamp of its micro-batch.

    The ledger is shared with the batch ingest job, so the two can alternate on the same table.
    """

    def ingest_batch(lines_df: DataFrame, _batch_id: int) -> None:
        with cached(lines_df):
            append_once(
                lines_df.drop("line_text").distinct(),
                lines_df,
                bronze,
                IngestRun(run_id),
            )

    return for_each_batch(
        stream_lines(bronze.spark, source_dir, **source_options),
        checkpoint_dir,
        ingest_batch,
    )


def silver_stream(
    orders: Table,
    products: Table,
    silver: SilverTables,
    run_id: str,
    checkpoint_dir: str,
    *,
    gold: GoldTables | None = None,
    **source_options: object,
) -> DataStreamWriter:
    """Update silver, and ``gold`` if given, to match a full rebuild regardless of load order."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        orders_df, products_df = read_feeds(orders.spark, orders.path, products.path)
        load_dates = distinct_values(batch_df, "load_date")
        written_loads = merge_loads(orders_df, products_df, silver, load_dates, run_id)
        if gold:
            restate_loads(orders_df, silver, gold, written_loads)

    lineage_df = replace(orders, schema=LINEAGE).stream(**source_options)
    return for_each_batch(lineage_df.select("load_date"), checkpoint_dir, merge_batch)


def gold_stream(
    curated: Table, gold: GoldTables, checkpoint_dir: str, **source_options: object
) -> DataStreamWriter:
    """Restate both gold tables for the order dates affected by each batch of curated orders.

    A file stream does not see deletes. If ``silver_stream`` maintains the curated table, it can
    also delete orders, so use it to maintain gold as well.
    """

    def restate_batch(batch_df: DataFrame, _batch_id: int) -> None:
        restate_affected_dates(curated, batch_df, gold)

    return for_each_batch(
        curated.stream(**source_options).select(*REQUIRED_COLUMNS),
        checkpoint_dir,
        restate_batch,
    )
