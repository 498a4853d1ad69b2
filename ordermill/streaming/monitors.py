"""Stateful streaming aggregates, upserted into a Parquet table after each micro-batch.

There is no watermark, because an order may arrive weeks late and must still be counted. The state
has one row per time window and group, so it grows with the time range rather than order volume.
Every new file is counted, so the source table must be append-only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import utc_day
from ordermill.operators.dedup import keep_last
from ordermill.operators.joins import union_by_name
from ordermill.operators.rules import REJECTION_REASON_COLUMN
from ordermill.plans.orders import classify_fields
from ordermill.plans.sales import filter_sales, total_quantity, total_sales
from ordermill.schemas import DATE, build_schema
from ordermill.sources.frames import distinct_values, create_empty_df
from ordermill.sources.table import Table
from ordermill.sources.workspace import cached
from ordermill.streaming.layers import for_each_batch

# Rows are pre-aggregated before the shuffle, and each state partition writes a file per batch.
STATE_PARTITIONS_CONF_KEY = "spark.ordermill.monitorStatePartitions"
DEFAULT_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class StreamingAggregate:
    """An aggregate over an append-only table, keyed by ``time`` and ``group``, saved to ``path``."""

    source: Table
    aggregate: Callable[[DataFrame], DataFrame]
    time: str
    group: str
    path: str

    @cached_property
    def _published(self) -> Table:
        spark = self.source.spark
        agg_schema = self.aggregate(create_empty_df(spark, self.source.schema)).schema
        return Table(spark, self.path, build_schema(agg_schema, month=DATE), "month")

    def start(self, checkpoint_dir: str, **trigger: object) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``.

        Each batch emits only updated aggregates, and only their month partitions are rewritten. A
        batch replayed after a failure starts from the same state and writes the same rows.
        """
        spark = self.source.spark
        stream_session = spark.newSession()
        num_partitions = spark.conf.get(
            STATE_PARTITIONS_CONF_KEY, str(DEFAULT_STATE_PARTITIONS)
        )
        stream_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        stream_df = replace(self.source, spark=stream_session).stream()
        writer = for_each_batch(self.aggregate(stream_df), checkpoint_dir, self._merge)
        return writer.outputMode("update").trigger(**trigger).start()

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        table = replace(self._published, spark=batch_df.sparkSession)
        table.finish_rewrites()
        merge_columns = {
            "month": F.trunc(utc_day(self.time), "month"),
            "is_new": F.lit(True),
        }
        with cached(batch_df.withColumns(merge_columns)) as updates_df:
            existing_df = table.read_or_empty().where(
                table.holds(distinct_values(updates_df, "month"))
            )
            merged_df = keep_last(
                union_by_name(existing_df, updates_df),
                [self.time, self.group],
                ["is_new"],
            )
            table.rewrite_partitions(merged_df)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Aggregate all currently available data, then stop."""
        self.start(checkpoint_dir, availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Return the most recently published aggregates."""
        return self._published.read_or_empty().drop("month")


def rejection_counts(orders: Table, path: str) -> StreamingAggregate:
    """Count bronze orders by UTC ingestion hour and first failed field validation rule."""

    def count_outcomes(df: DataFrame) -> DataFrame:
        outcome = F.coalesce(REJECTION_REASON_COLUMN, F.lit("PASSED")).alias("outcome")
        return (
            classify_fields(df)
            .groupBy(F.window("ingestion_timestamp", "1 hour"), outcome)
            .agg(F.count("*").alias("order_rows"))
            .select(F.col("window.start").alias("hour_start"), "outcome", "order_rows")
        )

    return StreamingAggregate(orders, count_outcomes, "hour_start", "outcome", path)


def with_hour_share(counts_df: DataFrame) -> DataFrame:
    """Add each outcome's share of the hourly total to the published rejection counts."""
    hourly_total = F.sum("order_rows").over(Window.partitionBy("hour_start"))
    return counts_df.withColumn("hour_share", F.col("order_rows") / hourly_total)


def sliding_sales(
    curated: Table,
    path: str,
    window_duration: str = "6 hours",
    slide_duration: str = "2 hours",
) -> StreamingAggregate:
    """Aggregate curated orders by category over sliding windows of ``order_timestamp``."""

    def aggregate_sales(df: DataFrame) -> DataFrame:
        bounds = (
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return (
            filter_sales(df)
            .groupBy(
                F.window("order_timestamp", window_duration, slide_duration), "category"
            )
            .agg(F.count("*").alias("order_rows"), total_quantity(), total_sales())
            .select(*bounds, "category", "order_rows", "total_quantity", "total_sales")
        )

    return StreamingAggregate(
        curated, aggregate_sales, "window_start", "category", path
    )
