import math

import pytest

from ordermill.jobs.gold import (
    backfill,
    publish,
    refresh_net_sales,
    restate_affected_dates,
)
from ordermill.schemas import LONG
from ordermill.sources.catalog import query_gold, register_gold, register_table
from ordermill.sources.lake import Lake
from tests.builders import (
    DAY_1,
    DAY_2,
    UNKNOWN_PRODUCT,
    bronze_orders,
    bronze_products,
    curated_orders,
    data_files,
    march,
)
from tests.comparison import assert_same_rows, collect_rows


def create_sales_for_days(spark, *days):
    rows = (
        {"order_id": f"O{i}", "order_date": march(day)} for i, day in enumerate(days)
    )
    return curated_orders(spark, *rows)


def write_curated_table(lake, curated_df):
    lake.silver.curated.replace(curated_df)
    return lake.silver.curated


def assert_orders_per_day(gold_tables, expected):
    for table in gold_tables:
        totals_df = table.read().select("order_date", "total_orders")
        assert_same_rows(
            totals_df,
            [(march(day), order_count) for day, order_count in expected.items()],
        )


def test_publish_excludes_incomplete_orders_and_aggregates_sales(spark, lake):
    curated_df = curated_orders(
        spark,
        *[{"order_amount": 0.004, "order_status": "cancelled"}] * 2,
        {"order_amount": 1.0, "product_name": "UNKNOWN", "order_status": None},
        {"order_id": "O2", "order_amount": math.nan, "category": None},
        *(
            {column: None}
            for column in ("order_id", "order_date", "quantity", "unit_price")
        ),
    )
    publish(curated_df, lake.gold)
    assert_same_rows(
        lake.gold.daily_product_sales.read().drop("order_date", "product_id"),
        [
            ("Kettle", "Kitchen", 1, 2, 0.01),
            ("UNKNOWN", "Kitchen", 1, 1, 1.0),
            ("Kettle", None, 1, 1, math.nan),
        ],
    )
    category_sales_df = lake.gold.category_sales.read().drop("order_date")
    assert_same_rows(
        category_sales_df, [("Kitchen", 1, 3, 1.01), (None, 1, 1, math.nan)]
    )


def test_int_overflow_fails_unless_counts_use_long_type(spark, lake):
    curated_df = curated_orders(spark, *[{"quantity": 2**30}] * 2)
    with pytest.raises(Exception, match="total_quantity does not fit"):
        publish(curated_df, lake.gold)
    bigint_gold = Lake(spark, lake.root, LONG).gold
    publish(curated_df, bigint_gold)
    assert collect_rows(bigint_gold.category_sales.read(), "total_quantity") == [
        (2**31,)
    ]


def test_publish_overwrites_only_partitions_present_in_input(spark, lake):
    publish(create_sales_for_days(spark, 1, 2, 2), lake.gold)
    publish(create_sales_for_days(spark, 2, 3), lake.gold)
    assert_orders_per_day(lake.gold, {1: 1, 2: 1, 3: 1})


def test_late_orders_restate_only_affected_dates(spark, lake):
    publish(create_sales_for_days(spark, 1, 2), lake.gold)
    files_before = [data_files(table, march(2)) for table in lake.gold]
    late_df = curated_orders(
        spark, {"order_id": "late"}, {"order_date": march(2), "quantity": None}
    )
    curated_table = write_curated_table(
        lake, create_sales_for_days(spark, 1, 2).union(late_df)
    )
    assert restate_affected_dates(curated_table, late_df, lake.gold) == {DAY_1}
    assert_orders_per_day(lake.gold, {1: 2, 2: 1})
    assert [data_files(table, march(2)) for table in lake.gold] == files_before


def test_backfill_rebuilds_only_requested_date_range(spark, lake):
    publish(create_sales_for_days(spark, 1, 2, 3), lake.gold)
    files_before = [data_files(table, march(1)) for table in lake.gold]
    for _ in range(2):
        backfill(
            write_curated_table(lake, create_sales_for_days(spark, 1, 1, 2, 2, 4, 5)),
            lake.gold,
            march(2),
            march(4),
        )
    assert_orders_per_day(lake.gold, {1: 1, 2: 2, 4: 1})
    assert [data_files(table, march(1)) for table in lake.gold] == files_before
    with pytest.raises(ValueError, match="before it starts"):
        backfill(lake.silver.curated, lake.gold, march(2), march(1))


def test_net_sales_drops_date_when_its_only_order_is_cancelled(spark, lake):
    table = lake.gold.category_sales
    products_df = bronze_products(spark)
    initial_orders = [
        {},
        {"order_id": "O2", "order_date": f"{DAY_2} 08:00:00", "order_status": None},
    ]
    updates = [
        {"order_status": " CANCELLED", "load_date": DAY_2},
        {
            "order_id": "O2",
            "order_status": "cancelled",
            "quantity": 0,
            "load_date": DAY_2,
        },
    ]
    refresh_net_sales(bronze_orders(spark, *initial_orders), products_df, table)
    refresh_net_sales(
        bronze_orders(spark, *initial_orders, *updates), products_df, table
    )
    assert collect_rows(table.read()) == [
        (march(2), UNKNOWN_PRODUCT["category"], 1, 1, 10.0)
    ]


def test_catalog_tables_stay_in_sync_with_stored_partitions(spark, lake):
    spark.sql("CREATE DATABASE shop")
    publish(create_sales_for_days(spark, 1, 2), lake.gold)
    for _ in range(2):
        table_names = register_gold(lake.gold, "shop")
    backfill(
        write_curated_table(lake, create_sales_for_days(spark, 3)),
        lake.gold,
        march(2),
        march(3),
    )
    for table, name in zip(lake.gold, table_names.values()):
        assert_same_rows(spark.table(name).select(*table.schema.names), table.read())
        assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    with pytest.raises(ValueError, match="already names another table"):
        register_table(lake.gold.daily_product_sales, "shop", "category_sales")


def test_query_gold_runs_ad_hoc_sql(spark, lake):
    publish(create_sales_for_days(spark, 1, 1, 2), lake.gold)
    sql = """
        SELECT '{all}', sum(total_orders), (SELECT max(total_sales) FROM category_sales)
        FROM daily_product_sales"""
    assert collect_rows(query_gold(lake.gold, sql)) == [("{all}", 3, 20.0)]
