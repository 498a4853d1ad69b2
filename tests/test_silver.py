import math

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.silver import quarantine_bad_loads, merge_loads, write_silver
from ordermill.operators.rules import REJECTION_REASON_COLUMN, Rule
from ordermill.plans.orders import (
    STANDARD_RULES,
    classify_orders,
    build_curated_orders,
    to_rejected_rows,
)
from ordermill.schemas import CURATED_ORDERS
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    bronze_orders,
    bronze_products,
    data_files,
    crash_before_write,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def products(spark):
    return bronze_products(spark, {})


def assert_matches_full_rebuild(silver, orders, products):
    rebuilt_dfs = build_curated_orders(orders, products, "any"), to_rejected_rows(
        classify_orders(orders), "any"
    )
    for table, expected_df in zip(silver, rebuilt_dfs):
        assert_same_rows(
            table.read().drop("pipeline_run_id"), expected_df.drop("pipeline_run_id")
        )


def test_first_failing_rule_sets_rejection_reason(spark):
    overrides_by_reason = {
        "NULL_ORDER_ID": {"order_id": " "},
        "NULL_CUSTOMER_ID": {"customer_id": ""},
        "NULL_PRODUCT_ID": {"product_id": None},
        "INVALID_ORDER_DATE": {"order_date": "2026-02-30 10:00:00"},
        "NULL_QUANTITY": {"quantity": None},
        "INVALID_QUANTITY": {"quantity": 0},
        "NULL_UNIT_PRICE": {"unit_price": None},
        "INVALID_UNIT_PRICE": {"unit_price": 0.0},
        "INVALID_ORDER_STATUS": {"order_status": ""},
        "DUPLICATE_ORDER_ID": {"load_date": DAY_2},
    }
    rows = [{"source_file_name": "sound"}]
    for reason, overrides in reversed(overrides_by_reason.items()):
        rows.append(rows[-1] | overrides | {"source_file_name": reason})
    classified_df = classify_orders(bronze_orders(spark, *rows))
    expected = [("sound", None), *zip(overrides_by_reason, overrides_by_reason)]
    assert_same_rows(
        classified_df.select("source_file_name", REJECTION_REASON_COLUMN), expected
    )


def test_standard_rules_accept_null_status_nan_price_and_tab_order_id(spark):
    order = {"order_id": "\t", "unit_price": math.nan, "order_status": None}
    assert collect_rows(
        classify_orders(bronze_orders(spark, order)), REJECTION_REASON_COLUMN
    ) == [(None,)]


def test_deduplication_keeps_first_by_load_then_file_then_time_then_fields(
    spark, products
):
    later_timestamp = NOON.replace(hour=13)
    duplicate_pairs = [
        ({"load_date": None, "source_file_name": "z.json"}, {}),
        (
            {"source_file_name": "10", "ingestion_timestamp": later_timestamp},
            {"source_file_name": "9"},
        ),
        ({"customer_id": "C9"}, {"ingestion_timestamp": later_timestamp}),
        ({"quantity": 2}, {"quantity": 10}),
        ({"customer_id": "\uff21"}, {"customer_id": "\U0001f4e6"}),
    ]
    rows = [
        row | {"order_id": f"O{i}"}
        for i, (retained, duplicate) in enumerate(duplicate_pairs)
        for row in (duplicate, retained | {"order_status": "pending"})
    ]
    curated_df = build_curated_orders(bronze_orders(spark, *rows), products, "run_1")
    assert collect_rows(curated_df, "order_status") == [("pending",)] * len(
        duplicate_pairs
    )


def test_fractional_quantity_is_validated_and_priced_before_truncation(spark, products):
    orders = bronze_orders(spark, {"quantity": 5}, {"order_id": "O2", "quantity": 1})
    curated_df = build_curated_orders(
        orders.withColumn("quantity", F.col("quantity") / 2), products, "run_1"
    )
    assert_same_rows(
        curated_df.select("quantity", "order_amount"), [(2, 25.0), (0, 5.0)]
    )


def test_custom_rules_accept_column_or_sql_expressions(spark):
    orders = bronze_orders(
        spark, {"quantity": 500}, {"order_id": "O2", "unit_price": 0.01}
    )
    custom_rules = [
        Rule("BULK", F.col("quantity") > 99),
        Rule("GIFT", "unit_price < 1"),
        *STANDARD_RULES,
    ]
    assert_same_rows(
        classify_orders(orders, custom_rules).select(REJECTION_REASON_COLUMN),
        [("BULK",), ("GIFT",)],
    )
    for invalid_rules in ([], custom_rules * 2):
        with pytest.raises(ValueError, match="at least one rule"):
            classify_orders(orders, invalid_rules)


@pytest.mark.parametrize(("mode", "copies"), [("replace", 1), ("append", 2)])
def test_rerun_replaces_or_appends_according_to_write_mode(
    spark, lake, products, mode, copies
):
    orders = bronze_orders(spark, {}, {})
    for run_id in ("run_1", "run_2"):
        write_silver(orders, products, lake.silver, run_id, mode=mode)
    assert [table.read().count() for table in lake.silver] == [copies, copies]


def test_unknown_write_mode_raises(spark, lake, products):
    with pytest.raises(ValueError, match="write mode"):
        write_silver(bronze_orders(spark), products, lake.silver, "run_1", mode="merge")


def test_rerun_recovers_from_crash_between_writes(spark, lake, products):
    orders = bronze_orders(spark, {}, {}, {"order_id": None, "load_date": None})
    with crash_before_write(lake.silver.rejected):
        write_silver(orders, products, lake.silver, "run_1")
    write_silver(orders, products, lake.silver, "run_1")
    assert_matches_full_rebuild(lake.silver, orders, products)


def test_merge_deduplicates_against_rejected_ids_without_rewriting_history(
    spark, lake, products
):
    history = [{}, {"order_id": "O2", "quantity": 0}]
    new_rows = [
        {"order_id": key, "load_date": DAY_2} for key in ("O1", "O2", "O3", "O3")
    ]
    orders = bronze_orders(spark, *history, *new_rows)
    write_silver(bronze_orders(spark, *history), products, lake.silver, "run_1")
    original_files = [data_files(table) for table in lake.silver]
    for _ in range(2):
        assert merge_loads(orders, products, lake.silver, [DAY_2], "run_2") == {DAY_2}
    curated_df = lake.silver.curated.read().select("order_id", "pipeline_run_id")
    assert_same_rows(curated_df, [("O1", "run_1"), ("O3", "run_2")])
    assert_matches_full_rebuild(lake.silver, orders, products)
    assert [data_files(table, DAY_1) for table in lake.silver] == original_files


@pytest.mark.parametrize("unwritten", ["curated", "rejected"])
def test_earlier_load_supersedes_existing_orders_after_crash_and_retry(
    spark, lake, products, unwritten
):
    history = [
        {"load_date": DAY_2},
        {"load_date": DAY_3},
        {"order_id": "O3", "load_date": DAY_3},
    ]
    orders = bronze_orders(spark, *history, {"quantity": -1, "load_date": None})
    write_silver(bronze_orders(spark, *history), products, lake.silver, "run_1")
    with crash_before_write(getattr(lake.silver, unwritten)):
        merge_loads(orders, products, lake.silver, [None], "run_2")
    assert merge_loads(orders, products, lake.silver, [None], "run_2") == {None, DAY_2}
    assert collect_rows(lake.silver.curated.read(), "order_id") == [("O3",)]
    assert_matches_full_rebuild(lake.silver, orders, products)


def test_quarantines_only_loads_above_rejection_threshold(spark, lake, products):
    at_threshold = [{"order_id": key} for key in ("O1", "O2", "O3", None)]
    above_threshold = [
        {"order_id": key, "load_date": None} for key in ("O4", "O5", "O5")
    ]
    quarantine_table = lake.table("silver", "held", CURATED_ORDERS)
    orders = bronze_orders(spark, *at_threshold, *above_threshold)
    assert_same_rows(
        quarantine_bad_loads(orders, products, lake.silver, quarantine_table, "run_1"),
        [
            (DAY_1, 4, 1, 0.25, "NULL_ORDER_ID", True, 3),
            (None, 3, 1, 1 / 3, "DUPLICATE_ORDER_ID", False, 0),
        ],
    )
    assert_same_rows(quarantine_table.read().select("order_id"), [("O4",), ("O5",)])
