"""Streaming queries run against simulated incremental loads.

The stream is started after each batch arrives and stops once it has processed the available data,
so every run after the first resumes from a checkpoint. Loads arrive in date order across three
batches, except that the earliest load arrives late, in the second batch, which then has to correct
the output of the first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.columns import null_safe_isin
from ordermill.plans.lineage import path_load_date
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    FIRST_RUN_ID,
    bronze_orders,
    curated_orders,
    read_line_archive,
)
from ordermill.schemas import BRONZE_ORDERS, BRONZE_PRODUCTS, RAW_ORDERS
from ordermill.sources.exports import export_path
from ordermill.sources.frames import distinct_values
from ordermill.sources.lake import Lake
from ordermill.sources.lines import restore_files
from ordermill.sources.table import Table
from ordermill.sources.volume import by_volume
from ordermill.streaming import monitors
from ordermill.streaming.layers import (
    bronze_stream,
    run_available_now,
    gold_stream,
    silver_stream,
)


def _simulate_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame], None],
    run_stream: Callable[[], None],
) -> None:
    load_dates = sorted(
        distinct_values(rows, "load_date"), key=lambda load_date: load_date or ""
    )
    late, on_time = load_dates[:1], load_dates[1:]
    batch_size = math.ceil(len(on_time) / 3)
    for batch_dates in (
        on_time[:batch_size],
        late + on_time[batch_size : 2 * batch_size],
        on_time[2 * batch_size :],
    ):
        write_batch(rows.where(null_safe_isin("load_date", batch_dates)))
        run_stream()


def _bronze_orders_table(lake: Lake) -> Table:
    return lake.table("bronze", "orders", BRONZE_ORDERS)


def stream_raw_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest arriving order files exactly once across restarts and return the bronze orders."""
    lake = Lake.scratch(spark)
    source_path = lake.path("raw", "orders")
    bronze_table = lake.bronze("orders")
    _simulate_stream(
        read_line_archive(spark, folder, "orders").withColumn(
            "load_date", path_load_date()
        ),
        partial(restore_files, folder=source_path),
        lambda: run_available_now(
            bronze_stream(
                source_path, bronze_table, FIRST_RUN_ID, lake.path("progress", "bronze")
            )
        ),
    )
    bronze_df = bronze_table.read_or_empty()
    return bronze_df.select(
        *RAW_ORDERS.names, "source_file_name", "load_date", "corrupt_record"
    )


STREAM_RAW_TO_BRONZE_SQL = f"""WITH {sql.INGEST_CTES}
SELECT * EXCLUDE (ingestion_timestamp, pipeline_run_id) FROM ingested_orders"""


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, deduplicate and enrich streaming orders and return the curated orders."""
    lake = Lake.scratch(spark)
    orders = _bronze_orders_table(lake)
    products = Table(spark, export_path(folder, "bronze_products"), BRONZE_PRODUCTS)
    checkpoint_path = lake.path("progress", "silver")
    _simulate_stream(
        bronze_orders(spark, folder),
        partial(orders.append, layout=by_volume),
        lambda: run_available_now(
            silver_stream(orders, products, lake.silver, FIRST_RUN_ID, checkpoint_path)
        ),
    )
    return lake.silver.curated.read_or_empty()


STREAM_BRONZE_TO_SILVER_SQL = f"WITH {sql.SILVER_CTES} FROM curated"


def stream_silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Update both gold tables from the curated orders stream and return category sales."""
    lake = Lake.scratch(spark)
    curated = lake.silver.curated
    _simulate_stream(
        curated_orders(spark, folder),
        curated.append,
        lambda: run_available_now(
            gold_stream(curated, lake.gold, lake.path("progress", "gold"))
        ),
    )
    return lake.gold.category_sales.read_or_empty()


STREAM_SILVER_TO_GOLD_SQL = f"WITH {sql.GOLD_CTES} FROM category_sales"


def stream_rejection_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation failures per ingestion hour in the bronze orders stream."""
    lake = Lake.scratch(spark)
    orders = _bronze_orders_table(lake)
    monitor = monitors.rejection_counts(orders, lake.path("live", "rejections"))
    run_stream = partial(monitor.catch_up, lake.path("progress", "rejections"))
    _simulate_stream(bronze_orders(spark, folder), orders.append, run_stream)
    return monitors.with_hour_share(monitor.read())


STREAM_REJECTION_MONITOR_SQL = f"""WITH {sql.ORDER_CTES}
SELECT date_trunc('hour', make_timestamp(epoch_us(ingestion_timestamp))) AS hour_start,
       coalesce(nullif(rejection_reason, 'DUPLICATE_ORDER_ID'), 'PASSED') AS outcome,
       count(*) AS order_rows, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM classified GROUP BY hour_start, outcome"""


def stream_sliding_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streaming sales by category over six-hour windows that slide every two hours."""
    lake = Lake.scratch(spark)
    curated = lake.silver.curated
    monitor = monitors.sliding_sales(curated, lake.path("live", "sales"))
    run_stream = partial(monitor.catch_up, lake.path("progress", "sales"))
    _simulate_stream(curated_orders(spark, folder), curated.append, run_stream)
    return monitor.read()


STREAM_SLIDING_SALES_SQL = f"""WITH {sql.SALES_CTE}
SELECT time_bucket(INTERVAL 2 HOUR, make_timestamp(epoch_us(order_timestamp))) - to_hours(back)
           AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end, category, count(*) AS order_rows,
       sum(quantity)::BIGINT AS total_quantity, {sql.TOTAL_SALES}
FROM (SELECT *, unnest([0, 2, 4]) AS back FROM sales WHERE order_timestamp IS NOT NULL)
GROUP BY window_start, category"""
