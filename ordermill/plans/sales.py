"""Sales filters and aggregations that build the gold tables from curated orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.numbers import narrow_to_int, round_to_cents
from ordermill.operators.dedup import keep_last
from ordermill.plans.orders import (
    ARRIVAL_ORDER,
    derive_measures,
    filter_field_valid_orders,
)
from ordermill.plans.products import enrich_orders
from ordermill.schemas import CATEGORY_SALES, INT

# A curated row with a null in any of these columns is excluded from sales.
REQUIRED_COLUMNS = ("order_id", "order_date", "quantity", "unit_price", "order_amount")

_COUNT_COLUMNS = ("total_orders", "total_quantity")


def is_sale() -> Column:
    """Return whether all required columns are non-null; any status, duplicates and NaN qualify."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def filter_sales(curated: DataFrame) -> DataFrame:
    """Return the curated rows that count as sales."""
    return curated.where(is_sale())


def order_month() -> Column:
    """Truncate the order date to the first day of its month."""
    return F.trunc("order_date", "month").alias("order_month")


def total_orders() -> Column:
    """Count distinct orders exactly. Spark distributes a skewed group by order id to count it."""
    return F.count_distinct("order_id").alias("total_orders")


def total_quantity() -> Column:
    """Sum the units sold."""
    return F.sum("quantity").alias("total_quantity")


def total_sales() -> Column:
    """Sum the order amounts, then round to cents."""
    return round_to_cents(F.sum("order_amount")).alias("total_sales")


def aggregate_totals(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate orders, quantity and sales by key, with 64-bit counts."""
    return sales.groupBy(*keys).agg(total_orders(), total_quantity(), total_sales())


def gold_rows(
    curated: DataFrame, schema: StructType, *, unique: bool = False
) -> DataFrame:
    """Aggregate curated orders into gold rows, using the keys and count types in ``schema``.

    Set ``unique`` when order ids are known to be unique to avoid the distinct count's shuffle.
    """
    if unique:
        return rolled_up(compute_subtotals(curated, schema), schema)
    return _downcast_counts(
        aggregate_totals(filter_sales(curated), *_get_key_columns(schema)), schema
    )


def compute_subtotals(curated: DataFrame, schema: StructType) -> DataFrame:
    """Compute unrounded subtotals of deduplicated orders at a gold table's grain.

    The subtotals are additive, so they can be rolled up to any coarser grain.
    """
    sums = (F.sum(name).alias(name) for name in ("quantity", "order_amount"))
    return (
        filter_sales(curated)
        .groupBy(*_get_key_columns(schema))
        .agg(F.count("*").alias("orders"), *sums)
    )


def rolled_up(parts: DataFrame, schema: StructType) -> DataFrame:
    """Roll up ``compute_subtotals`` output of the same or a finer grain into gold rows."""
    order_count = F.sum("orders").alias("total_orders")
    totals = parts.groupBy(*_get_key_columns(schema)).agg(
        order_count, total_quantity(), total_sales()
    )
    return _downcast_counts(totals, schema)


def _get_key_columns(schema: StructType) -> list[str]:
    return [
        name for name in schema.names if name not in (*_COUNT_COLUMNS, "total_sales")
    ]


def _downcast_counts(totals: DataFrame, schema: StructType) -> DataFrame:
    int_columns = [name for name in _COUNT_COLUMNS if schema[name].dataType == INT]
    return totals.withColumns(
        {name: narrow_to_int(F.col(name), name) for name in int_columns}
    )


def compute_net_sales(
    orders: DataFrame, products: DataFrame, schema: StructType = CATEGORY_SALES
) -> DataFrame:
    """Build gold rows from each bronze order's latest valid version, excluding cancelled orders."""
    latest = keep_last(filter_field_valid_orders(orders), ["order_id"], ARRIVAL_ORDER)
    non_cancelled = latest.where(~F.col("clean_status").eqNullSafe("cancelled"))
    return gold_rows(
        enrich_orders(derive_measures(non_cancelled), products), schema, unique=True
    )
