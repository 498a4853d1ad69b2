"""Upserts into current-state tables, which keep the latest valid version of each order or product.

A row never leaves its ``home_load`` partition: the load that first inserted its id. Most updates
affect recent ids, so a merge rewrites few partitions regardless of history size. A key index
identifies those partitions without shuffling the stored ids.

Merges take complete loads, which may arrive out of order or be replayed, with or without new rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ordermill.operators.dedup import keep_last
from ordermill.operators.joins import join_dimension
from ordermill.operators.skew import hash_prefixed_keys
from ordermill.plans import orders as order_plans
from ordermill.plans import products as product_plans
from ordermill.plans.lineage import load_date_sort_key
from ordermill.schemas import (
    DOUBLE,
    INT,
    LONG,
    RAW_PRODUCTS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ordermill.sources.frames import distinct_values
from ordermill.sources.indexes import KeyIndex
from ordermill.sources.table import Table
from ordermill.sources.workspace import cached, materialize, scratch_scope

ORDER_STATE = build_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    order_timestamp=TIMESTAMP,
    quantity=INT,
    unit_price=DOUBLE,
    order_amount=DOUBLE,
    order_status=STRING,
    load_date=STRING,
    first_status=STRING,
    versions_per_load=MapType(STRING, LONG),
    home_load=STRING,
)
PRODUCT_STATE = build_schema(RAW_PRODUCTS, load_date=STRING, home_load=STRING)

# Takes the stored and incoming rows for a key, as structs, and returns the row to keep.
ConflictResolver = Callable[[Column, Column], Column]


def order_state_table(spark: SparkSession, path: str) -> Table:
    """Return the state table maintained by ``merge_orders``."""
    return Table(spark, path, ORDER_STATE, "home_load")


def product_state_table(spark: SparkSession, path: str) -> Table:
    """Return the state table maintained by ``merge_products``."""
    return Table(spark, path, PRODUCT_STATE, "home_load")


def merge_orders(state: Table, orders: DataFrame) -> None:
    """Upsert bronze order loads. An invalid update never overwrites a valid version."""
    _upsert(state, "order_id", _build_order_state(orders), _resolve_order)


def current_orders(state: Table) -> DataFrame:
    """Return each order's latest valid version, with its first status and ``versions`` count."""
    version_count = F.aggregate(
        F.map_values("versions_per_load"), F.lit(0).cast(LONG), F.try_add
    )
    return (
        state.read()
        .withColumn("versions", version_count)
        .drop("versions_per_load", "home_load")
    )


def merge_products(state: Table, products: DataFrame) -> None:
    """Upsert bronze product loads. Incomplete rows are ignored, so they never erase a value."""
    complete = product_plans.get_complete_products(products)
    latest = keep_last(complete, ["product_id"], product_plans.ARRIVAL)
    _upsert(
        state,
        "product_id",
        latest.withColumn("home_load", F.col("load_date")),
        _pick_latest_row,
    )


def current_products(state: Table) -> DataFrame:
    """Return each product's latest complete version and its load date."""
    return state.read().drop("home_load")


def merge_products_with_outcome(state: Table, products: DataFrame) -> DataFrame:
    """Upsert, then return all current products marked ``inserted``, ``updated`` or ``unchanged``."""
    attributes = F.struct(*product_plans.ATTRIBUTE_COLUMNS)
    state.finish_rewrites()
    stored = state.read_or_empty().select("product_id", attributes.alias("before"))
    snapshot = materialize(stored, "products")
    merge_products(state, products)
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != attributes, "updated")
        .otherwise("unchanged")
    )
    joined = join_dimension(current_products(state), snapshot, "product_id")
    return joined.withColumn("outcome", outcome).drop("before")


def _build_order_state(orders: DataFrame) -> DataFrame:
    """Build one state row per order from the given loads only."""
    version = F.struct(*order_plans.ARRIVAL_ORDER, "order_timestamp", "clean_status")
    per_load = (
        order_plans.filter_field_valid_orders(orders)
        .groupBy(*hash_prefixed_keys("order_id"), load_date_sort_key().alias("load"))
        .agg(
            F.min(version)["clean_status"].alias("first_status"),
            F.max(version).alias("latest"),
            F.count("*").alias("versions"),
        )
    )
    # Skew is bounded here: even a hot key has only one row per load.
    per_order = per_load.groupBy(*hash_prefixed_keys("order_id")).agg(
        F.max_by("latest", "load").alias("latest"),
        F.min_by("first_status", "load").alias("first_status"),
        F.map_from_entries(F.collect_list(F.struct("load", "versions"))).alias(
            "versions_per_load"
        ),
        F.min_by("latest.load_date", "load").alias("home_load"),
    )
    flattened = per_order.select(
        "latest.*", "first_status", "versions_per_load", "home_load"
    )
    return order_plans.derive_measures(flattened)


def _pick_latest_row(stored: Column, arriving: Column) -> Column:
    is_later = load_date_sort_key(arriving.load_date) >= load_date_sort_key(
        stored.load_date
    )
    return F.when(is_later, arriving).otherwise(stored)


def _resolve_order(stored: Column, arriving: Column) -> Column:
    stored_counts = stored.versions_per_load
    new_counts = arriving.versions_per_load
    is_earlier = F.array_min(F.map_keys(new_counts)) <= F.array_min(
        F.map_keys(stored_counts)
    )
    # Overwrite each load's count instead of adding to it, to keep the merge idempotent.
    merged_counts = F.map_zip_with(
        new_counts, stored_counts, lambda _, new, old: F.coalesce(new, old)
    )
    return (
        _pick_latest_row(stored, arriving)
        .withField(
            "first_status", F.when(is_earlier, arriving).otherwise(stored).first_status
        )
        .withField("versions_per_load", merged_counts)
    )


@scratch_scope()
def _upsert(
    state: Table, key: str, updates: DataFrame, resolve: ConflictResolver
) -> None:
    """Upsert ``updates`` (one row per key), rewriting only the partitions those keys belong to."""
    if not state.exists():
        state.replace(updates)
        return

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, F.struct(*state.schema.names).alias(alias))

    stored = F.col("stored")
    arriving = F.col("arriving")
    merged = (
        F.when(arriving.isNull(), stored)
        .when(stored.isNull(), arriving)
        .otherwise(resolve(stored, arriving).withField("home_load", stored.home_load))
    )
    state.finish_rewrites()
    stored_rows = state.read()
    with cached(updates.select(*state.schema.names)) as updates:
        index_entries = KeyIndex(state, key, ("home_load",)).enter(
            updates, history=stored_rows
        )
        affected_rows = stored_rows.where(
            state.holds(distinct_values(index_entries, "home_load"))
        )
        joined = pack_as_struct(affected_rows, "stored").join(
            pack_as_struct(updates, "arriving"), key, "full"
        )
        state.rewrite_partitions(joined.select(merged.alias("row")).select("row.*"))
