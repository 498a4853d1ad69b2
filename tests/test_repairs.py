"""Tests for jobs that modify tables: repairs, upserts, and reject handling for nested checkouts."""

import math
from datetime import datetime

from ordermill.jobs import upserts
from ordermill.jobs.checkouts import REJECTED_LINES, publish_checkouts
from ordermill.jobs.gold import publish
from ordermill.jobs.repairs import (
    fill_unknown_products,
    deduplicate_reruns,
    replay_date_rejects,
)
from ordermill.jobs.silver import write_silver
from ordermill.sources.frames import create_local_df
from tests.awkward_tables import NESTED_ORDERS_SCHEMA
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ORDER,
    UNKNOWN_PRODUCT,
    bronze_orders,
    bronze_products,
    curated_orders,
    data_files,
    march,
    crash_before_write,
)
from tests.comparison import assert_same_rows, collect_rows


def test_deduplicate_reruns_keeps_latest_run(spark, lake):
    curated_df = curated_orders(
        spark,
        {"unit_price": 1.0},
        {"unit_price": math.nan, "pipeline_run_id": "run_2"},
        *[{"unit_price": 7.0, "pipeline_run_id": "run_2"}] * 2,
        {"order_id": None},
    )
    first_pass_df = deduplicate_reruns(curated_df, lake.path("silver", "once")).read()
    assert collect_rows(first_pass_df, "unit_price", "pipeline_run_id", "copies") == [
        (7.0, "run_2", 4)
    ]
    second_pass_df = deduplicate_reruns(
        first_pass_df, lake.path("silver", "twice")
    ).read()
    assert_same_rows(second_pass_df.drop("copies"), first_pass_df.drop("copies"))


def test_product_backfill_rewrites_only_affected_partitions(spark, lake):
    curated_table = lake.silver.curated
    curated_table.replace(
        curated_orders(
            spark,
            UNKNOWN_PRODUCT | {"load_date": None},
            UNKNOWN_PRODUCT | {"load_date": None, "order_id": "O2", "brand": None},
            UNKNOWN_PRODUCT
            | {"order_id": "O3", "product_id": "P9", "order_date": march(2)},
        )
    )
    publish(curated_table.read(), lake.gold)

    def list_unaffected_files():
        return [
            data_files(curated_table, DAY_1),
            *(data_files(table, march(2)) for table in lake.gold),
        ]

    files_before = list_unaffected_files()
    products_df = bronze_products(spark, {})
    with crash_before_write(curated_table):
        fill_unknown_products(curated_table, products_df, lake.gold)
    updated_df = fill_unknown_products(curated_table, products_df, lake.gold).read()
    assert_same_rows(
        updated_df.select("order_id", "category", "repaired"),
        [("O1", "Kitchen", True), ("O2", "UNKNOWN", None), ("O3", "UNKNOWN", None)],
    )
    for table in lake.gold:
        expected = [(march(1), "Kitchen"), (march(1), "UNKNOWN"), (march(2), "UNKNOWN")]
        assert_same_rows(table.read().select("order_date", "category"), expected)
    assert list_unaffected_files() == files_before


def test_replay_date_rejects_recovers_each_order_once(spark, lake):
    orders_df = bronze_orders(
        spark,
        {},
        {"order_date": "2026-03-02", "load_date": DAY_2},
        {"order_id": "O2", "order_date": " 02/03/2026 08:30:00 "},
        {"order_id": "O2", "order_date": "2026-03-03T09:00:00", "load_date": DAY_2},
        {"order_id": "O3", "order_date": "2026-03-02", "quantity": 0},
        {"order_id": "O4", "order_date": "30/02/2026 08:30:00"},
    )
    products_df = bronze_products(spark, {})
    write_silver(orders_df, products_df, lake.silver, "run_1")
    for run_id in ("run_2", "run_3"):
        replay_date_rejects(lake.silver, products_df, run_id)
    assert_same_rows(
        lake.silver.curated.read().select(
            "order_id", "order_timestamp", "pipeline_run_id"
        ),
        [
            ("O1", datetime(2026, 3, 1, 12), "run_1"),
            ("O2", datetime(2026, 3, 2, 8, 30), "run_2"),
        ],
    )


def test_order_upsert_handles_late_replayed_and_extended_batches(spark, lake):
    state_table = upserts.order_state_table(spark, lake.path("silver", "order_state"))
    day_2_batch = [{"order_status": "pending", "load_date": DAY_2}] * 2
    day_3_batch = [
        {"quantity": 2, "load_date": DAY_3},
        {"quantity": None, "load_date": DAY_3},
    ]
    extended_batch = [
        *day_3_batch,
        {"order_status": "Cancelled", "load_date": DAY_3, "source_file_name": "b"},
    ]
    undated_batch = [{"order_status": None, "load_date": None}]
    upserts.merge_orders(
        state_table, bronze_orders(spark, {"order_id": "O2"}, *day_2_batch)
    )
    unaffected_files = data_files(state_table, DAY_1)
    for batch in (day_3_batch, undated_batch, extended_batch, day_2_batch):
        upserts.merge_orders(state_table, bronze_orders(spark, *batch))
    columns = (
        "order_id",
        "quantity",
        "order_status",
        "load_date",
        "first_status",
        "versions",
    )
    assert_same_rows(
        upserts.current_orders(state_table).select(*columns),
        [
            ("O1", 1, "cancelled", DAY_3, None, 5),
            ("O2", 1, "completed", DAY_1, "completed", 1),
        ],
    )
    assert data_files(state_table, DAY_1) == unaffected_files


def test_product_upsert_is_idempotent(spark, lake):
    state_table = upserts.product_state_table(
        spark, lake.path("silver", "product_state")
    )
    upserts.merge_products(
        state_table, bronze_products(spark, {}, {"product_id": "P2"})
    )
    changes = [
        {"brand": "Bolt"},
        {"product_id": "P2", "brand": " "},
        {"product_id": "P3"},
    ]
    updates_df = bronze_products(
        spark, *(row | {"load_date": DAY_2} for row in changes)
    )
    merged_df = upserts.merge_products_with_outcome(state_table, updates_df)
    assert_same_rows(
        merged_df.select("product_id", "brand", "outcome"),
        [
            ("P1", "Bolt", "updated"),
            ("P2", "Acme", "unchanged"),
            ("P3", "Acme", "inserted"),
        ],
    )
    rows_before_rerun = collect_rows(state_table.read())
    rerun_df = upserts.merge_products_with_outcome(state_table, updates_df)
    assert set(collect_rows(rerun_df, "outcome")) == {("unchanged",)}
    assert_same_rows(state_table.read(), rows_before_rerun)


def test_rejected_line_items_are_written_with_position_and_reason(spark, lake):
    basket = [DEFAULT_ORDER, None, DEFAULT_ORDER | {"quantity": 0}, DEFAULT_ORDER]
    checkout = (
        "O1",
        DEFAULT_ORDER["order_date"],
        None,
        {"id": "C1"},
        basket,
        None,
        DAY_1,
    )
    rejected_table = lake.table("silver", "rejected_lines", REJECTED_LINES)
    checkouts_df = create_local_df(spark, [checkout] * 2, NESTED_ORDERS_SCHEMA)
    sales_table = lake.gold.category_sales
    publish_checkouts(
        checkouts_df, bronze_products(spark, {}), sales_table, rejected_table
    )
    assert collect_rows(sales_table.read()) == [(march(1), "Kitchen", 1, 2, 20.0)]
    reasons_df = rejected_table.read().select("entry_no", "rejection_reason")
    assert_same_rows(reasons_df, [(2, "NULL_PRODUCT_ID"), (3, "INVALID_QUANTITY")])
