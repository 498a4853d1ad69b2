"""Check that streams interrupted mid-batch resume without data loss or duplicates."""

from datetime import datetime
from pathlib import Path

from ordermill.jobs.compaction import compact
from ordermill.jobs.ingest import ingest_new_files
from ordermill.plans.lineage import IngestRun
from ordermill.schemas import BRONZE_ORDERS, BRONZE_PRODUCTS
from ordermill.sources.ledger import Ledger
from ordermill.streaming.layers import (
    bronze_stream,
    run_available_now,
    gold_stream,
    silver_stream,
)
from ordermill.streaming.monitors import (
    rejection_counts,
    sliding_sales,
    with_hour_share,
)
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    DEFAULT_ORDER,
    bronze_orders,
    bronze_products,
    curated_orders,
    data_files,
    write_raw_file,
    march,
    stopping_at,
    crash_before_write,
)
from tests.comparison import assert_same_rows, collect_rows


def delete_checkpoint_commit(checkpoint_dir, batch_id):
    """Delete a batch's commit files to simulate a crash after its writes but before its commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(checkpoint_dir, "commits", name).unlink(missing_ok=True)


def test_files_are_ingested_exactly_once_across_streaming_and_batch(lake):
    source = lake.path("raw", "orders")
    bronze = lake.bronze("orders")

    def run_stream():
        run_available_now(
            bronze_stream(source, bronze, "stream", lake.path("progress", "bronze"))
        )

    write_raw_file(lake, "orders", DAY_1, DEFAULT_ORDER, DEFAULT_ORDER)
    with stopping_at(Ledger, "record"):
        run_stream()
    write_raw_file(lake, "orders", DAY_2, DEFAULT_ORDER)
    ingest_new_files(source, bronze, IngestRun("batch"))
    write_raw_file(lake, "orders", DAY_3, DEFAULT_ORDER)
    run_stream()
    ingested_df = bronze.read().dropna(subset="ingestion_timestamp")
    assert_same_rows(
        ingested_df.select("load_date", "pipeline_run_id"),
        [(DAY_1, "stream"), (DAY_1, "stream"), (DAY_2, "batch"), (DAY_3, "stream")],
    )


def test_invalid_record_from_earlier_load_removes_order_from_silver_and_gold(
    spark, lake
):
    orders = lake.table("bronze", "orders", BRONZE_ORDERS)
    products = lake.table("bronze", "products", BRONZE_PRODUCTS)

    def run_stream():
        checkpoint_dir = lake.path("progress", "silver")
        run_available_now(
            silver_stream(
                orders, products, lake.silver, "run_1", checkpoint_dir, gold=lake.gold
            )
        )

    other_order = {
        "order_id": "O2",
        "order_date": f"{DAY_2} 08:00:00",
        "load_date": DAY_2,
    }
    products.append(bronze_products(spark, {}))
    orders.append(bronze_orders(spark, {"load_date": DAY_2}, other_order))
    run_stream()
    orders.append(bronze_orders(spark, {"quantity": 0}))
    with crash_before_write(lake.silver.rejected):
        run_stream()
    run_stream()
    assert collect_rows(lake.silver.curated.read(), "order_id", "brand") == [
        ("O2", "Acme")
    ]
    reasons_df = lake.silver.rejected.read().select("load_date", "rejection_reason")
    assert_same_rows(
        reasons_df, [(DAY_1, "INVALID_QUANTITY"), (DAY_2, "DUPLICATE_ORDER_ID")]
    )
    for table in lake.gold:
        assert collect_rows(table.read(), "order_date", "total_orders") == [
            (march(2), 1)
        ]


def test_gold_stream_handles_late_and_duplicate_orders_and_ignores_compaction(
    spark, lake
):
    curated = lake.silver.curated

    def run_stream():
        run_available_now(
            gold_stream(curated, lake.gold, lake.path("progress", "gold"))
        )

    curated.append(
        curated_orders(spark, {}, {"order_date": march(2), "load_date": DAY_2})
    )
    run_stream()
    original_files = [data_files(table, march(2)) for table in lake.gold]
    curated.append(curated_orders(spark, {}, {"order_id": "late", "load_date": DAY_3}))
    with crash_before_write(lake.gold.category_sales):
        run_stream()
    compact(curated)
    run_stream()
    for table in lake.gold:
        totals_df = table.read().select("order_date", "total_orders", "total_sales")
        assert_same_rows(totals_df, [(march(1), 2, 30.0), (march(2), 1, 10.0)])
    assert [data_files(table, march(2)) for table in lake.gold] == original_files


def test_rejection_counts_are_idempotent_on_batch_replay(spark, lake):
    orders = lake.table("bronze", "orders", BRONZE_ORDERS)
    checkpoint_dir = lake.path("progress", "live")
    monitor = rejection_counts(orders, lake.path("live", "rejections"))
    orders.append(bronze_orders(spark, {}, {}, {"quantity": 0}))
    monitor.catch_up(checkpoint_dir)
    delete_checkpoint_commit(checkpoint_dir, 0)
    orders.append(
        bronze_orders(spark, {"ingestion_timestamp": NOON.replace(minute=59)})
    )
    monitor.catch_up(checkpoint_dir)
    hour = datetime(2026, 3, 1, 12)
    expected = [(hour, "PASSED", 3, 0.75), (hour, "INVALID_QUANTITY", 1, 0.25)]
    assert_same_rows(with_hour_share(monitor.read()), expected)


def test_late_order_is_counted_in_all_three_sliding_windows(spark, lake):
    curated = lake.silver.curated
    checkpoint_dir = lake.path("progress", "live")
    monitor = sliding_sales(curated, lake.path("live", "sales"))
    for timestamps in ([NOON, NOON.replace(year=2027)], [NOON.replace(hour=14), None]):
        curated.append(
            curated_orders(spark, *({"order_timestamp": ts} for ts in timestamps))
        )
        monitor.catch_up(checkpoint_dir)
    windows_df = monitor.read().where("year(window_start) = 2026")
    totals_df = windows_df.selectExpr(
        "hour(window_start)", "hour(window_end)", "order_rows"
    )
    assert_same_rows(totals_df, [(8, 14, 1), (10, 16, 2), (12, 18, 2), (14, 20, 1)])
