"""End-to-end tests from raw files to gold, using a small synthetic dataset with an expected outcome per row."""

import json
from pathlib import Path

import pytest

from ordermill.cli import main
from ordermill.jobs.compaction import compact
from ordermill.jobs.end_to_end import rebuild_lake, refresh_lake
from ordermill.schemas import RAW_ORDERS, RAW_PRODUCTS
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ORDER,
    DEFAULT_PRODUCT,
    data_files,
    write_raw_file,
    march,
    crash_before_write,
)
from tests.comparison import assert_same_rows, collect_rows

TEN_AM = "2026-03-20 10:00:00"

PRODUCTS = {
    "2026-03-20": [
        ("P1", "Kettle", "Kitchen", "Acme"),
        ("P2", "Toaster", "Kitchen", "Acme"),
        ("P3", "Lamp", "Home", " "),
        ("P4", "Rug", None, "Loom"),
        ("", "Ghost", "Home", "Loom"),
    ],
    "2026-03-21": [("P1", "Kettle v2", "Home", "Acme"), ("P3", "Lamp", "Home", "Lumo")],
}
# Each tuple holds the seven source fields, then the expected rejection reason (None if accepted).
ORDERS = {
    "2026-03-20": [
        ("O1", "C1", "P1", "2026-03-20 09:00:00", 2, 10.5, "completed", None),
        ("O2", "C2", "P1", "2026-03-20 23:59:59", 1, 10.5, " PENDING ", None),
        ("O3", "C1", "P2", TEN_AM, 3, 19.99, "cancelled", None),
        ("O4", "C3", "P3", TEN_AM, 1, 40.0, None, None),
        ("O5", "C3", "P4", TEN_AM, 1, 5.0, "completed", None),
        ("O6", "C3", " P1", TEN_AM, 2, 1.25, "completed", None),
        (" ", "C1", "P1", "bad", 0, 1.0, "Löst", "NULL_ORDER_ID"),
        ("O8", "", "P1", TEN_AM, 1, 1.0, "completed", "NULL_CUSTOMER_ID"),
        ("O9", "C1", None, TEN_AM, 1, 1.0, "completed", "NULL_PRODUCT_ID"),
        ("O10", "C1", "P1", "2026-03-20", 1, 1.0, "completed", "INVALID_ORDER_DATE"),
        (
            "O11",
            "C1",
            "P1",
            "2026-02-30 10:00:00",
            1,
            1.0,
            "completed",
            "INVALID_ORDER_DATE",
        ),
        ("O12", "C1", "P1", TEN_AM, None, 1.0, "completed", "NULL_QUANTITY"),
        ("O13", "C1", "P1", TEN_AM, 0, 1.0, "completed", "INVALID_QUANTITY"),
        ("O14", "C1", "P1", TEN_AM, 1, None, "completed", "NULL_UNIT_PRICE"),
        ("O15", "C1", "P1", TEN_AM, 1, 0.0, "completed", "INVALID_UNIT_PRICE"),
        ("O16", "C1", "P1", TEN_AM, 1, 1.0, "shipped", "INVALID_ORDER_STATUS"),
        ("O17", "C1", "P1", TEN_AM, 1, 1.0, "", "INVALID_ORDER_STATUS"),
    ],
    "2026-03-21": [
        (
            "O1",
            "C1",
            "P1",
            "2026-03-21 09:00:00",
            9,
            10.5,
            "completed",
            "DUPLICATE_ORDER_ID",
        ),
        ("O13", "C1", "P1", TEN_AM, 1, 1.0, "completed", "DUPLICATE_ORDER_ID"),
        (
            "O2",
            "C2",
            "P1",
            "2026-03-21 09:00:00",
            -1,
            10.5,
            "pending",
            "INVALID_QUANTITY",
        ),
        ("O21", "C4", "P1", "2026-03-20 18:00:00", 4, 10.5, "completed", None),
        (
            "O22",
            "C4",
            "P2",
            "2026-03-21 00:00:00",
            10,
            19.99,
            "completed",
            "DUPLICATE_ORDER_ID",
        ),
        ("O22", "C4", "P2", "2026-03-21 00:00:00", 2, 19.99, "completed", None),
    ],
}
EXPECTED_PRODUCT_SALES = [
    (march(20), "P1", "Kettle", "Kitchen", 3, 7, 73.5),
    (march(20), "P2", "Toaster", "Kitchen", 1, 3, 59.97),
    (march(20), "P3", "Lamp", "Home", 1, 1, 40.0),
    (march(20), "P4", "UNKNOWN", "UNKNOWN", 1, 1, 5.0),
    (march(20), " P1", "UNKNOWN", "UNKNOWN", 1, 2, 2.5),
    (march(21), "P2", "Toaster", "Kitchen", 1, 2, 39.98),
]
EXPECTED_CATEGORY_SALES = [
    (march(20), "Kitchen", 4, 10, 133.47),
    (march(20), "Home", 1, 1, 40.0),
    (march(20), "UNKNOWN", 2, 3, 7.5),
    (march(21), "Kitchen", 1, 2, 39.98),
]


def write_raw_loads(lake, *load_dates):
    for load_date in load_dates:
        for feed, schema, rows in (
            ("orders", RAW_ORDERS, ORDERS[load_date]),
            ("products", RAW_PRODUCTS, PRODUCTS[load_date]),
        ):
            write_raw_file(
                lake, feed, load_date, *(dict(zip(schema.names, row)) for row in rows)
            )


def assert_expected_tables(lake):
    curated = [
        (order_id, None)
        for (order_id,) in collect_rows(lake.silver.curated.read(), "order_id")
    ]
    rejected = collect_rows(
        lake.silver.rejected.read(), "raw_record", "rejection_reason"
    )
    assert_same_rows(
        curated
        + [(json.loads(record).get("order_id"), reason) for record, reason in rejected],
        [(row[0].strip() or None, row[-1]) for rows in ORDERS.values() for row in rows],
    )
    blank_id_record = (
        '{"customer_id":"C1","product_id":"P1","order_date":"bad","quantity":0,'
        '"unit_price":1.0,"order_status":"Löst"}'
    )
    assert (blank_id_record, "NULL_ORDER_ID") in rejected
    assert_same_rows(lake.gold.daily_product_sales.read(), EXPECTED_PRODUCT_SALES)
    assert_same_rows(lake.gold.category_sales.read(), EXPECTED_CATEGORY_SALES)


def test_rebuild_is_idempotent(spark, lake):
    write_raw_loads(lake, *ORDERS)
    for run_id in ("run_1", "run_2"):
        assert_expected_tables(rebuild_lake(spark, lake.root, run_id))


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_refreshes_produce_same_tables_in_either_order(spark, lake, newest_first):
    for load_date in sorted(ORDERS, reverse=newest_first):
        write_raw_loads(lake, load_date)
        refresh_lake(spark, lake.root, load_date)
    assert_expected_tables(lake)


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_crash(spark, lake):
    def list_partition_files(day):
        return [data_files(table, day) for table in (lake.silver.curated, *lake.gold)]

    unmatched_order = DEFAULT_ORDER | {
        "order_id": "O2",
        "product_id": "P2",
        "order_date": f"{DAY_2} 08:00:00",
    }
    write_raw_file(lake, "products", DAY_1, DEFAULT_PRODUCT)
    write_raw_file(lake, "orders", DAY_1, DEFAULT_ORDER)
    write_raw_file(lake, "orders", DAY_1, DEFAULT_ORDER, name="b.json")
    write_raw_file(lake, "orders", DAY_2, unmatched_order)
    refresh_lake(spark, lake.root, "run_1")
    day_1_files = list_partition_files(DAY_1)

    write_raw_file(
        lake,
        "products",
        DAY_3,
        DEFAULT_PRODUCT,
        DEFAULT_PRODUCT | {"product_id": "P2", "category": "Home"},
    )
    with crash_before_write(lake.gold.category_sales):
        refresh_lake(spark, lake.root, "run_2")
    refresh_lake(spark, lake.root, "run_2")
    sales_df = lake.gold.category_sales.read().select("order_date", "category")
    assert_same_rows(sales_df, [(march(1), "Kitchen"), (march(2), "Home")])
    assert list_partition_files(DAY_1) == day_1_files

    all_files = list_partition_files("*")
    compact(lake.bronze("orders"))
    refresh_lake(spark, lake.root, "run_3")
    assert list_partition_files("*") == all_files


def test_cli_runs_ingest_silver_and_gold_jobs(lake):
    write_raw_loads(lake, *ORDERS)
    paths_by_flag = {
        "--orders-source": lake.path("raw", "orders"),
        "--products-source": lake.path("raw", "products"),
        "--bronze-orders": lake.bronze("orders").path,
        "--bronze-products": lake.bronze("products").path,
        "--rejected": lake.silver.rejected.path,
        "--curated": lake.silver.curated.path,
        "--product-sales": lake.gold.daily_product_sales.path,
        "--category-sales": lake.gold.category_sales.path,
    }
    options = [f"{flag}={path}" for flag, path in paths_by_flag.items()]
    main(["ingest", *options[:4], "--run-id", "run_1"])
    main(["silver", *options[2:6], "--run-id", "run_1"])
    main(["gold", *options[5:], "--run-id", "run_1"])
    assert_expected_tables(lake)


def test_cli_maintains_and_queries_lake(spark, lake, tmp_path):
    write_raw_loads(lake, *ORDERS)
    spark.sql("CREATE DATABASE reporting")
    main(["rebuild", lake.root, "--run-id", "run_1"])
    main(["refresh", lake.root, "--run-id", "run_2"])
    main(["compact", lake.root])
    main(["backfill", lake.root, "2026-03-20", "2026-03-21"])
    main(["register", lake.root, "reporting"])
    assert spark.table("reporting.category_sales").count() == len(
        EXPECTED_CATEGORY_SALES
    )

    export_args = [
        "sql",
        lake.root,
        "SELECT * FROM category_sales",
        "--output",
        str(tmp_path / "out"),
    ]
    main(export_args)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), EXPECTED_CATEGORY_SALES)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(export_args)


@pytest.mark.usefixtures("spark")
def test_cli_lists_and_runs_built_in_queries(small_tables, capsys):
    paths_before = set(Path(small_tables).iterdir())
    main(["list"])
    main(["query", "load_calendar", small_tables])
    stdout = capsys.readouterr().out
    assert "raw_to_gold" in stdout and "gap_days" in stdout
    assert set(Path(small_tables).iterdir()) == paths_before
