"""Tests that the bulk code paths for large inputs shuffle less data and produce the same rows."""

from pyspark.sql import functions as F

from ordermill.jobs.erasure import ERASED, erase_customers
from ordermill.jobs.silver import merge_loads, write_silver
from ordermill.queries import gold, silver, streams
from ordermill.schemas import BRONZE_ORDERS
from ordermill.session import scoped_settings
from ordermill.sources.lake import Lake
from ordermill.sources.volume import BULK_ROWS_CONF_KEY, by_volume
from tests.builders import (
    DAY_1,
    DAY_2,
    LOW_THRESHOLD_CONFIG,
    bronze_orders,
    bronze_products,
)
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows
from tests.query_plans import (
    get_physical_plan,
    measure_shuffle_bytes,
    measure_shuffle_rows,
    written_plans,
)

FORCE_BULK_CONFIG = {BULK_ROWS_CONF_KEY: "1"}
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_bulk_orders(spark, num_rows, load_date=DAY_1):
    """Generate bronze orders where 2% have a null order ID and 2% duplicate the previous row's ID."""
    numbered_df = bronze_orders(spark, {"load_date": load_date}).crossJoin(
        spark.range(num_rows)
    )
    order_id = F.expr("if(id % 50 = 0, NULL, string(id - int(id % 50 = 2)))")
    id_columns = {"order_id": order_id, "customer_id": F.expr("sha2(string(id), 256)")}
    return numbered_df.withColumns(id_columns).drop("id")


def test_bulk_build_shuffles_full_rows_once_and_matches_standard_build(spark, tmp_path):
    orders_df = generate_bulk_orders(spark, 20_000)
    products_df = bronze_products(spark, {})
    standard, bulk = (
        Lake(spark, str(tmp_path / name)).silver for name in ("usual", "bulk")
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: orders_df.repartition(8, "order_id").collect()
    )
    write_silver(orders_df, products_df, standard, "run")
    with scoped_settings(spark, FORCE_BULK_CONFIG | NO_BROADCAST_CONFIG):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: write_silver(orders_df, products_df, bulk, "run")
        )
    assert shuffle_bytes < 1.5 * single_shuffle_bytes
    for actual, expected in zip(bulk, standard):
        assert_same_rows(actual.read(), expected.read())


def test_bulk_input_with_many_loads_is_still_repartitioned_by_load(spark):
    with scoped_settings(spark, FORCE_BULK_CONFIG):
        few_loads_df, many_loads_df = (
            by_volume(spark.range(n).selectExpr("string(id) load_date"))
            for n in (9, 99)
        )
    assert "Exchange" not in get_physical_plan(
        few_loads_df
    ) and "Exchange" in get_physical_plan(many_loads_df)


def test_bulk_retraction_matches_full_rebuild(spark, awkward_tables):
    with scoped_settings(spark, FORCE_BULK_CONFIG | LOW_THRESHOLD_CONFIG):
        actual_df = gold.withdraw_ingest_runs(spark, awkward_tables)
    assert_same_rows(
        actual_df, fetch_sql_rows(gold.WITHDRAW_INGEST_RUNS_SQL, awkward_tables)
    )


def test_merging_half_of_bronze_has_bounded_shuffle_volume(spark, tmp_path):
    orders_df = generate_bulk_orders(spark, 5_000).union(
        generate_bulk_orders(spark, 5_000, DAY_2).withColumn(
            "order_id", F.expr("order_id || '00'")
        )
    )
    products_df = bronze_products(spark, {})
    full_build, merged = (
        Lake(spark, str(tmp_path / name)).silver for name in ("whole", "merged")
    )
    write_silver(orders_df, products_df, full_build, "run")
    write_silver(
        orders_df.where(F.col("load_date") == DAY_2), products_df, merged, "run"
    )
    with scoped_settings(spark, FORCE_BULK_CONFIG | NO_BROADCAST_CONFIG):
        shuffle_rows = measure_shuffle_rows(
            spark, lambda: merge_loads(orders_df, products_df, merged, [DAY_1], "run")
        )
    assert shuffle_rows < 4 * 10_000
    for actual, expected in zip(merged, full_build):
        assert_same_rows(actual.read(), expected.read())


def test_small_earlier_load_supersedes_rows_using_index(spark, tmp_path):
    orders_df = generate_bulk_orders(spark, 10).union(
        generate_bulk_orders(spark, 200, DAY_2)
    )
    products_df = bronze_products(spark, {})
    full_build, merged = (
        Lake(spark, str(tmp_path / name)).silver for name in ("whole", "merged")
    )
    write_silver(orders_df, products_df, full_build, "run")
    write_silver(
        orders_df.where(F.col("load_date") == DAY_2), products_df, merged, "run"
    )
    with scoped_settings(spark, FORCE_BULK_CONFIG):
        assert merge_loads(orders_df, products_df, merged, [DAY_1], "run") == {
            DAY_1,
            DAY_2,
        }
    assert any(tmp_path.glob("merged/**/_index"))
    for actual, expected in zip(merged, full_build):
        assert_same_rows(actual.read(), expected.read())


def test_bulk_stream_output_matches_batch_job(spark, awkward_tables):
    with scoped_settings(spark, FORCE_BULK_CONFIG):
        actual_df = streams.stream_bronze_to_silver(spark, awkward_tables)
    assert_same_rows(
        actual_df, fetch_sql_rows(streams.STREAM_BRONZE_TO_SILVER_SQL, awkward_tables)
    )


def test_erasure_evaluates_customer_input_once(spark, lake):
    orders_df = bronze_orders(spark, {}, {})
    bronze = lake.table("bronze", "orders", BRONZE_ORDERS)
    bronze.append(orders_df)
    write_silver(orders_df, bronze_products(spark, {}), lake.silver, "run")
    customers_df = (
        spark.range(10_000).repartition(4).selectExpr("'C' || id % 2 AS customer_id")
    )
    assert (
        measure_shuffle_rows(
            spark, lambda: erase_customers(customers_df, bronze, lake.silver)
        )
        < 20_000
    )
    assert collect_rows(bronze.read(), "customer_id") == [(ERASED,), (ERASED,)]


def test_bulk_restart_skips_curated_rebalance_on_both_attempts(spark, awkward_tables):
    with scoped_settings(spark, FORCE_BULK_CONFIG), written_plans(spark) as plans:
        actual_df = silver.restart_silver_build(spark, awkward_tables)
    assert ["REBALANCE" in plan for plan in plans if "product_name" in plan] == [
        False,
        False,
    ]
    assert_same_rows(
        actual_df, fetch_sql_rows(silver.RESTART_SILVER_BUILD_SQL, awkward_tables)
    )
