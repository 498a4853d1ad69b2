"""The product catalogue, built from successive loads of the product feed."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import trim_and_lower, is_filled
from ordermill.operators import windows
from ordermill.operators.components import connected_components
from ordermill.operators.dedup import keep_first, keep_last
from ordermill.operators.joins import join_dimension, join_as_of
from ordermill.operators.rules import Rule, first_failed_rule
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.lineage import arrival_order
from ordermill.schemas import RAW_PRODUCTS

ATTRIBUTE_COLUMNS = ("product_name", "category", "brand")
ARRIVAL = arrival_order(RAW_PRODUCTS.names)

# Placeholder for the attributes of a product that is missing from the catalogue.
UNKNOWN = "UNKNOWN"


def is_complete() -> Column:
    """Return whether the product id and all three attributes are non-null and non-blank."""
    return reduce(and_, map(is_filled, RAW_PRODUCTS.names))


def get_complete_products(products: DataFrame) -> DataFrame:
    """Return the complete bronze rows, which are eligible for the catalogue."""
    return products.where(is_complete())


def build_product_master(products: DataFrame) -> DataFrame:
    """Build the silver lookup from the earliest complete row per id, ignoring later versions."""
    earliest = keep_first(get_complete_products(products), ["product_id"], ARRIVAL)
    return earliest.select(*RAW_PRODUCTS.names, "load_date")


def join_product_master(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product master on exact product id; unmatched orders get null attributes."""
    return join_dimension(
        orders, build_product_master(products).drop("load_date"), "product_id"
    )


def fill_unknown(orders: DataFrame) -> DataFrame:
    """Fill null product attributes with ``UNKNOWN``, as unmatched orders still count as sales."""
    return orders.fillna(UNKNOWN, list(ATTRIBUTE_COLUMNS))


def enrich_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add product name, category and brand to every order."""
    return fill_unknown(join_product_master(orders, products))


def enrich_orders_as_of(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Join each order to the latest product version loaded on or before its ``order_date``.

    Also adds that version's ``product_load_date`` and a ``matched`` flag.
    """
    versions = keep_last(
        get_complete_products(products), ["product_id", "load_date"], ARRIVAL
    ).select(
        *RAW_PRODUCTS.names,
        F.col("load_date").alias("day"),
        F.col("load_date").alias("product_load_date"),
    )
    orders_with_day = orders.withColumn("day", F.col("order_date").cast("string"))
    joined = join_as_of(orders_with_day, versions, "product_id", "day", into="version")
    matched = F.col("version").isNotNull().alias("matched")
    return fill_unknown(joined.select(*orders.columns, "version.*", matched))


def get_dropped_products(products: DataFrame) -> DataFrame:
    """Return the bronze rows excluded from the product master, with their ``drop_reason``."""
    required_field_rules = [
        Rule(f"NULL_{name.upper()}", ~is_filled(name)) for name in RAW_PRODUCTS.names
    ]
    incomplete = products.where(~is_complete()).withColumn(
        "drop_reason", first_failed_rule(required_field_rules)
    )
    ranked = windows.apply_group_windows(
        get_complete_products(products),
        detect_hot_keys(products, "product_id"),
        ARRIVAL,
        place=windows.row_number(),
        master=windows.first_row(*ATTRIBUTE_COLUMNS),
    )
    matches_master = F.struct(*ATTRIBUTE_COLUMNS) == F.col("master")
    duplicates = ranked.where(F.col("place") > 1).select(
        *products.columns,
        F.when(matches_master, "SAME_AS_MASTER")
        .otherwise("CHANGE_IGNORED")
        .alias("drop_reason"),
    )
    return incomplete.unionByName(duplicates).select(
        *RAW_PRODUCTS.names, "source_file_name", "load_date", "drop_reason"
    )


def build_product_history(products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with one row per version.

    Unchanged resends do not create a version; reverting to earlier values does.
    """
    hot_keys = detect_hot_keys(products, "product_id")
    with_previous = windows.apply_group_windows(
        get_complete_products(products),
        hot_keys,
        ARRIVAL,
        before=windows.previous_row(*ATTRIBUTE_COLUMNS),
    )
    changes = with_previous.where(
        ~F.struct(*ATTRIBUTE_COLUMNS).eqNullSafe(F.col("before"))
    ).drop("before")
    versions = windows.apply_group_windows(
        changes,
        hot_keys,
        ARRIVAL,
        version_no=windows.row_number(),
        successor=windows.next_row("load_date"),
    )
    return versions.select(
        "product_id",
        F.col("version_no").cast("int"),
        *ATTRIBUTE_COLUMNS,
        F.col("load_date").alias("valid_from"),
        F.col("successor.load_date").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )


def find_duplicate_product_groups(products: DataFrame) -> DataFrame:
    """Group product ids that ever shared a name and brand, directly or transitively."""
    normalized = get_complete_products(products).select(
        "product_id",
        trim_and_lower("product_name").alias("name"),
        trim_and_lower("brand").alias("brand"),
    )
    # Link each id to the smallest id with the same name and brand, so one edge per row is enough.
    anchors = (
        normalized.groupBy("name", "brand")
        .agg(F.min("product_id").alias("anchor"), F.max("product_id").alias("last"))
        .where(F.col("anchor") != F.col("last"))
        .drop("last")
    )
    edges = join_dimension(normalized, anchors, "name", "brand", how="inner").select(
        "product_id", "anchor"
    )
    components = connected_components(edges).toDF(
        "product_id", "group_id", "group_size"
    )
    return join_dimension(
        normalized.select("product_id").distinct(), components, "product_id"
    ).select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
