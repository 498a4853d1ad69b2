"""Check the query plan properties that the jobs need in order to scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.gold import backfill
from ordermill.jobs.ingest import ingest_new_files
from ordermill.jobs.silver import merge_loads
from ordermill.jobs.upserts import merge_orders, order_state_table
from ordermill.operators import bloom, windows
from ordermill.operators.dedup import flag_repeats
from ordermill.operators.joins import join_dimension
from ordermill.operators.parsing import parse_records
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.lineage import IngestRun
from ordermill.plans.products import build_product_master
from ordermill.plans.sales import gold_rows
from ordermill.quality.feeds import faulty_lines
from ordermill.queries.common import bronze_products, curated_orders, read_line_archive
from ordermill.queries.silver_steps import gold_daily_product_sales
from ordermill.schemas import BRONZE_ORDERS, CATEGORY_SALES, RAW_ORDERS
from ordermill.session import scoped_settings
from ordermill.sources.lake import Lake
from tests import builders
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DEFAULT_ORDER,
    bronze_orders,
    data_files,
    write_raw_file,
    march,
)
from tests.comparison import collect_rows
from tests.query_plans import get_physical_plan, measure_shuffle_rows, written_plans

NUM_ROWS = 48_000
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, scaling AQE thresholds to match."""
    skew_config = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with scoped_settings(spark, skew_config | NO_BROADCAST_CONFIG):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id"
        )


def max_partition_rows(df):
    return max(collect_rows(df.groupBy(F.spark_partition_id()).count(), "count"))[0]


@pytest.mark.usefixtures("low_limits")
def test_ranking_spreads_exact_duplicates_across_partitions(skewed):
    keys_df = skewed.select("key")
    groups = detect_hot_keys(keys_df, "key")
    flagged_df = flag_repeats(keys_df, groups, ["key"], "is_repeat").where("is_repeat")
    ranked_df = windows.apply_group_windows(
        keys_df, groups, ["key"], place=windows.row_number()
    )
    for duplicates_df in (flagged_df, ranked_df.where("place > 1")):
        assert duplicates_df.count() == NUM_ROWS / 3 - 1
        assert max_partition_rows(duplicates_df) < NUM_ROWS / 8


def test_dimension_join_uses_skew_join_without_broadcast(skewed):
    facts_df = skewed.withColumn("payload", F.sha2(F.col("id").cast("string"), 256))
    joined_df = join_dimension(facts_df, skewed.groupBy("key").count(), "key")
    assert len(collect_rows(joined_df)) == NUM_ROWS
    assert "skew=true" in get_physical_plan(joined_df)


def test_product_join_respects_session_broadcast_threshold(spark, small_tables):
    with scoped_settings(spark, NO_BROADCAST_CONFIG):
        assert "Broadcast" not in get_physical_plan(
            gold_daily_product_sales(spark, small_tables)
        )


@pytest.mark.parametrize(
    ("limit", "most_kept"), [(10**6, 1_100), (1_024, 3_000), (100, NUM_ROWS)]
)
def test_bloom_filter_prunes_history_by_broadcast_within_size_limit(
    spark, limit, most_kept
):
    with scoped_settings(spark, {bloom.BYTES_SETTING: str(limit)}):
        bloom_filter = bloom.build_bounded_filter(spark.range(1_000), "id")
    candidates_df = bloom_filter.possible_members(spark.range(NUM_ROWS), "id")
    ids = {key for (key,) in collect_rows(candidates_df)}
    assert ids >= set(range(1_000)) and len(ids) <= most_kept
    assert bloom_filter.certain_strangers(
        spark.range(NUM_ROWS), "id"
    ).count() == NUM_ROWS - len(ids)
    assert (
        "BroadcastHashJoin" in get_physical_plan(candidates_df)
        and 64 * bloom_filter.blocks <= limit
    )


def generate_sequential_orders(spark, first_id, last_id, load_date):
    template_df = bronze_orders(spark, {"load_date": load_date})
    order_number = F.explode(F.sequence(F.lit(first_id), F.lit(last_id)))
    return template_df.withColumn("order_id", order_number).withColumn(
        "order_id", F.expr("'O' || order_id")
    )


def merge_into_silver(lake, orders, load_date):
    merge_loads(
        orders,
        builders.bronze_products(lake.spark, {}),
        lake.silver,
        [load_date],
        "run",
    )


def merge_into_state(lake, orders, load_date):
    state = order_state_table(lake.spark, lake.path("silver", "state"))
    if not state.exists():
        merge_orders(state, orders.where(F.col("load_date") < load_date))
    merge_orders(state, orders.where(F.col("load_date") == load_date))


@pytest.mark.parametrize("merge", [merge_into_silver, merge_into_state])
def test_merge_shuffle_does_not_grow_with_history_size(spark, tmp_path, merge):
    def measure_merge_shuffle(history_size):
        lake = Lake(spark, str(tmp_path / str(history_size)))
        bronze = lake.table("bronze", "orders", BRONZE_ORDERS)
        bronze.append(generate_sequential_orders(spark, -history_size, 0, DAY_1))
        bronze.append(generate_sequential_orders(spark, 1, 200, DAY_2))
        merge(lake, bronze.read(), DAY_2)
        bronze.append(generate_sequential_orders(spark, 151, 350, DAY_3))
        return measure_shuffle_rows(spark, lambda: merge(lake, bronze.read(), DAY_3))

    with scoped_settings(spark, NO_BROADCAST_CONFIG):
        assert (
            200 < measure_merge_shuffle(30_000) <= 1.05 * measure_merge_shuffle(3_000)
        )


def test_ingest_plan_size_does_not_grow_with_file_count(spark, tmp_path):
    def measure_plan_size(num_files):
        lake = Lake(spark, str(tmp_path / f"{num_files:03}"))
        bronze = lake.bronze("orders")
        with written_plans(spark) as plans:
            for day in (DAY_1, DAY_2):
                for i in range(num_files):
                    write_raw_file(
                        lake, "orders", day, DEFAULT_ORDER, name=f"delivery_{i}.json"
                    )
                ingest_new_files(lake.path("raw", "orders"), bronze, IngestRun("run"))
        assert bronze.read().count() == 2 * num_files and "delivery_" not in "".join(
            plans
        )
        return len(re.sub(r"\d+", "", "".join(plans)))

    assert measure_plan_size(100) == pytest.approx(measure_plan_size(2), rel=0.01)


def test_new_file_filter_avoids_per_row_path_decoding(spark, lake):
    bronze = lake.bronze("orders")
    for day in (DAY_1, DAY_2):
        write_raw_file(lake, "orders", day, DEFAULT_ORDER)
        with written_plans(spark) as plans:
            ingest_new_files(lake.path("raw", "orders"), bronze, IngestRun("run"))
    filters = re.findall(rf"- Filter .*{DAY_2}.*", "".join(plans))
    assert filters and all(
        x.count("regexp_extract") == 1 and "replace" not in x for x in filters
    )
    assert sorted(collect_rows(bronze.read(), "load_date")) == [(DAY_1,), (DAY_2,)]


def test_backfill_scans_only_partitions_containing_requested_dates(spark, lake):
    order_days_by_load = {DAY_1: [1], DAY_2: [2], DAY_3: [1, 3], None: [2]}
    rows = [
        {"load_date": load, "order_date": march(day)}
        for load in order_days_by_load
        for day in order_days_by_load[load]
    ]
    curated = lake.silver.curated
    curated.append(builders.curated_orders(spark, *rows))
    backfill(curated, lake.gold, march(3), march(3))
    # Corrupt the partitions that should be pruned, so the job fails if it reads them.
    for file in (
        data_files(curated) - data_files(curated, DAY_1) - data_files(curated, DAY_3)
    ):
        file.write_bytes(b"no longer Parquet")
    with written_plans(spark) as plans:
        backfill(curated, lake.gold, march(1), march(1))
    assert len(plans) == 2
    assert all(re.search(r"PartitionFilters: \[[^]]*load_date", plan) for plan in plans)
    assert sorted(collect_rows(lake.gold.category_sales.read(), "total_quantity")) == [
        (1,),
        (2,),
    ]


def test_products_are_partially_deduplicated_before_shuffle(spark, small_tables):
    plan = get_physical_plan(build_product_master(bronze_products(spark, small_tables)))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_gold_scan_prunes_columns_and_pushes_down_filters(spark, small_tables):
    plan = get_physical_plan(
        gold_rows(curated_orders(spark, small_tables), CATEGORY_SALES)
    )
    scanned_columns = re.findall(r"(\w+):", plan.split("ReadSchema: ")[1])
    assert scanned_columns == [
        "order_id",
        "category",
        "order_date",
        "quantity",
        "unit_price",
        "order_amount",
    ]
    assert "IsNotNull(order_amount)" in plan.split("PushedFilters: ")[1]


def test_unique_orders_are_aggregated_with_one_shuffle(spark, small_tables):
    totals_df = gold_rows(
        curated_orders(spark, small_tables), CATEGORY_SALES, unique=True
    )
    assert get_physical_plan(totals_df).count("Exchange") == 1


@pytest.mark.parametrize(
    ("parse", "further_looks"), [(parse_records, 2), (faulty_lines, 1)]
)
def test_only_irregular_lines_are_parsed_more_than_once(
    spark, small_tables, parse, further_looks
):
    plan = get_physical_plan(
        parse(read_line_archive(spark, small_tables, "orders"), RAW_ORDERS)
    )
    assert plan.count("from_json") == 1 + further_looks and "Exchange" not in plan
    assert plan.count('{"line":, CASE WHEN') == further_looks
