"""Tests for lake amendments that must persist across refreshes, and for edge-case raw loads."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.cli import main
from ordermill.jobs.end_to_end import rebuild_lake, refresh_lake, retract_runs
from ordermill.jobs.erasure import erase_customers
from ordermill.jobs.silver import quarantine_bad_loads
from ordermill.jobs.star import Star, publish_loads
from ordermill.schemas import CURATED_ORDERS
from ordermill.sources.catalog import register_gold
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ORDER,
    DEFAULT_PRODUCT,
    bronze_orders,
    bronze_products,
    curated_orders,
    data_files,
    write_raw_file,
    create_df,
    crash_before_write,
)
from tests.comparison import assert_same_rows, collect_rows


def order(order_id, day=DAY_1, **overrides):
    return (
        DEFAULT_ORDER
        | {"order_id": order_id, "order_date": f"{day} 12:00:00"}
        | overrides
    )


def units_sold(lake):
    totals_df = lake.gold.category_sales.read()
    return sorted(
        collect_rows(
            totals_df.selectExpr("string(order_date)", "category", "total_quantity")
        )
    )


def test_retraction_restores_rejected_duplicates_and_survives_rebuild(spark, lake):
    write_raw_file(lake, "products", DAY_1, DEFAULT_PRODUCT)
    write_raw_file(lake, "orders", DAY_1, order("O1"))
    refresh_lake(spark, lake.root, "good")
    files_before = data_files(lake.silver.curated, DAY_1)
    write_raw_file(
        lake,
        "products",
        DAY_2,
        DEFAULT_PRODUCT | {"product_id": "P2", "category": "Wrong"},
    )
    write_raw_file(lake, "orders", DAY_2, order("O2", DAY_2, quantity=100))
    refresh_lake(spark, lake.root, "faulty")
    write_raw_file(lake, "orders", DAY_3, order("O2", DAY_3, quantity=2))
    write_raw_file(lake, "orders", "2026-03-04", order("O3", DAY_3, product_id="P2"))
    refresh_lake(spark, lake.root, "resend")
    assert units_sold(lake) == [
        (DAY_1, "Kitchen", 1),
        (DAY_2, "Kitchen", 100),
        (DAY_3, "Wrong", 1),
    ]

    expected = [(DAY_1, "Kitchen", 1), (DAY_3, "Kitchen", 2), (DAY_3, "UNKNOWN", 1)]
    with crash_before_write(lake.gold.category_sales):
        retract_runs(lake, ["faulty"], "undo")
    main(["withdraw", lake.root, "faulty", "never_ran", "--run-id", "undo"])
    assert units_sold(lake) == expected and lake.silver.rejected.read().isEmpty()
    assert data_files(lake.silver.curated, DAY_1) == files_before
    assert units_sold(rebuild_lake(spark, lake.root, "again")) == expected
    assert lake.bronze("orders").read().count() == 4


def test_replayed_order_stays_in_gold_until_superseded_by_earlier_valid_order(
    spark, lake
):
    write_raw_file(lake, "products", DAY_1, DEFAULT_PRODUCT)
    write_raw_file(lake, "orders", DAY_2, order("O1"), order("O2", quantity=0))
    write_raw_file(lake, "orders", DAY_3, order("O2", "03/03/2026", quantity=5))
    refresh_lake(spark, lake.root, "run_1")
    main(["replay", lake.root, "--run-id", "replay"])
    assert units_sold(lake) == [(DAY_1, "Kitchen", 1), (DAY_3, "Kitchen", 5)]

    write_raw_file(lake, "orders", DAY_3, order("O3"), name="b.json")
    for job in (refresh_lake, rebuild_lake):
        job(spark, lake.root, "run_2")
        assert units_sold(lake) == [(DAY_1, "Kitchen", 2), (DAY_3, "Kitchen", 5)]
        replayed_df = lake.silver.curated.read().where("pipeline_run_id = 'replay'")
        assert collect_rows(replayed_df, "order_id") == [("O2",)]
    write_raw_file(lake, "orders", DAY_1, order("O2"))
    assert units_sold(refresh_lake(spark, lake.root, "run_3")) == [
        (DAY_1, "Kitchen", 3)
    ]


def test_inferred_types_and_year_zero_propagate_to_catalog_tables(spark, lake):
    write_raw_file(lake, "products", DAY_1, DEFAULT_PRODUCT | {"colour": "red"})
    write_raw_file(lake, "orders", DAY_1, order("int"))
    refresh_lake(spark, lake.root, "declared")
    spark.sql("CREATE DATABASE loose")
    table_names = register_gold(lake.gold, "loose")
    batches = [
        [
            order("bigint", "0000-01-01", gift={"wrap": True}),
            order("huge", quantity=2**40),
        ],
        [order("double", DAY_2, quantity=2.5, unit_price=10, gift=1)],
        [
            order("text", DAY_3, quantity="3", unit_price="1e2"),
            order("bad", quantity=True),
        ],
    ]
    for i, records in enumerate(batches):
        write_raw_file(lake, "orders", DAY_2, *records, name=f"{i}.json")
        main(["refresh", lake.root, "--run-id", f"run_{i}", "--infer"])
    sales_df = spark.table(table_names["category_sales"])
    assert_same_rows(
        sales_df.selectExpr("string(order_date)", "total_quantity", "total_sales"),
        [
            ("0000-01-01", 1, 10.0),
            (DAY_1, 1, 10.0),
            (DAY_2, 2, 25.0),
            (DAY_3, 3, 300.0),
        ],
    )
    quantity_types = {
        dict(df.dtypes)["quantity"] for df in lake.bronze("orders").generations()
    }
    assert quantity_types == {"int", "bigint", "double", "string"}
    assert (
        collect_rows(lake.silver.rejected.read(), "rejection_reason")
        == [("NULL_QUANTITY",)] * 2
    )


def test_erasure_redacts_customer_in_all_files_and_recovers_from_crash(spark, lake):
    write_raw_file(lake, "products", DAY_1, DEFAULT_PRODUCT)
    truncated_json = json.dumps(order("O4", customer_id='Zed"9')).partition(
        '", "product_id'
    )[0]
    customer_orders = [
        order("O1", customer_id='Zed"9'),
        order("O2", customer_id=' zed"9', quantity="two"),
    ]
    write_raw_file(lake, "orders", DAY_1, *customer_orders, order("O3"), truncated_json)
    write_raw_file(lake, "orders", DAY_2, order("O5"))
    sales_before = units_sold(refresh_lake(spark, lake.root, "run_1"))
    tables = lake.bronze("orders"), *lake.silver
    counts_before = [t.read().count() for t in tables]
    files_before = [data_files(t, DAY_2) for t in tables]

    requests_df = create_df(spark, "customer_id string", [('ZED"9 ',), (None,), (" ",)])
    with crash_before_write(lake.silver.rejected):
        erase_customers(requests_df, tables[0], lake.silver)
    erase_customers(requests_df, tables[0], lake.silver)
    contents = (
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(lake.root).rglob("*.parquet")
    )
    assert "zed" not in str(list(contents)).lower()
    [(record,)] = collect_rows(
        lake.silver.rejected.read().where("raw_record != '{}'"), "raw_record"
    )
    assert json.loads(record)["customer_id"] == "ERASED"
    assert [t.read().count() for t in tables] == counts_before
    assert [data_files(t, DAY_2) for t in tables] == files_before
    assert units_sold(rebuild_lake(spark, lake.root, "run_2")) == sales_before


def test_erasure_raises_on_staging_data_left_by_another_job(spark, lake):
    curated_table = lake.silver.curated
    with crash_before_write(curated_table):
        curated_table.rewrite_partitions(curated_orders(spark, {}))
    with pytest.raises(RuntimeError, match="_rewrites"):
        erase_customers(curated_orders(spark, {}), lake.bronze("orders"), lake.silver)


def test_surrogate_keys_are_gapless_and_stable_across_crashes_and_reruns(spark, lake):
    star = Star.at(spark, lake.root)
    publish_loads(
        curated_orders(spark, {"customer_id": "M"}, {"customer_id": None}), star
    )
    rows = (
        {"customer_id": customer_id, "load_date": DAY_2}
        for customer_id in ("A", "M", None)
    )
    second_load_df = curated_orders(spark, *rows)
    with crash_before_write(star.customers.table):
        publish_loads(second_load_df, star)
    for _ in range(2):
        publish_loads(second_load_df, star)
    facts_df = star.joined().select(
        "customer_id", "customer_key", "product_key", "date_key"
    )
    assert_same_rows(
        facts_df,
        [
            (*customer, 1, 20260301)
            for customer in [(None, 1), ("M", 2)] * 2 + [("A", 3)]
        ],
    )


def test_empty_load_date_is_distinct_from_null(spark, lake):
    load_dates = ["", "", None]
    rows = (
        {"order_id": f"O{i}", "load_date": load_date}
        for i, load_date in enumerate(load_dates)
    )
    orders_df = bronze_orders(spark, *rows)
    quarantine_table = lake.table("silver", "held", CURATED_ORDERS)
    summary_df = quarantine_bad_loads(
        orders_df, bronze_products(spark), lake.silver, quarantine_table, "run_1"
    )
    assert_same_rows(
        summary_df.select("load_date", "published_rows"), [("", 2), (None, 1)]
    )
