"""Silver to gold: publish daily sales by product and by category."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ordermill.functions.columns import null_safe_isin
from ordermill.functions.times import utc_day
from ordermill.operators.joins import union_by_name
from ordermill.plans.orders import filter_field_valid_orders
from ordermill.plans.sales import (
    gold_rows,
    compute_net_sales,
    rolled_up,
    filter_sales,
    compute_subtotals,
)
from ordermill.schemas import CURATED_ORDERS, INT
from ordermill.session import described_as, run_concurrently
from ordermill.sources.catalog import refresh_registered_tables
from ordermill.sources.frames import distinct_values
from ordermill.sources.indexes import build_pruning_filter
from ordermill.sources.lake import GoldTables, SilverTables
from ordermill.sources.table import Table
from ordermill.sources.workspace import cached


def build_gold(
    spark: SparkSession,
    curated_path: str,
    product_sales_path: str,
    category_sales_path: str,
    run_id: str,
    *,
    count_type: DataType = INT,
) -> GoldTables:
    """Publish both gold tables from the curated table.

    ``run_id`` is not stored in gold; it only labels the Spark jobs in the event log.
    """
    gold = GoldTables.at(spark, product_sales_path, category_sales_path, count_type)
    with described_as(spark, f"silver to gold, {run_id}"):
        publish(Table(spark, curated_path, CURATED_ORDERS).read(), gold)
    return gold


def publish(curated: DataFrame, gold: GoldTables) -> None:
    """Overwrite only the order date partitions that have sales in ``curated``.

    Pass every row for a date, from all loads, or its partition is overwritten with a partial total.
    """
    _write_gold_tables(curated, gold, Table.replace_partitions)


def republish(curated: DataFrame, gold: GoldTables, *, unique: bool = False) -> None:
    """Fully overwrite both gold tables. Set ``unique`` if order ids are guaranteed to be unique."""
    _write_gold_tables(curated, gold, Table.replace, unique)


def build_date_filter(curated: Table, gold: GoldTables, predicate: Column) -> Column:
    """Combine an ``order_date`` predicate with a filter that prunes loads with no matching date."""
    return build_pruning_filter(
        curated, "order_date", predicate, notes_in=gold.category_sales
    )


def restate_dates(curated: Table, gold: GoldTables, dates: Collection[str]) -> None:
    """Recompute and publish the given order dates from all loads that contain them."""
    publish(
        curated.read().where(
            build_date_filter(curated, gold, null_safe_isin("order_date", dates))
        ),
        gold,
    )


def restate_affected_dates(
    curated: Table, new_orders: DataFrame, gold: GoldTables
) -> set[str]:
    """Restate and return the order dates affected by the ``new_orders`` added to ``curated``."""
    dates = distinct_values(filter_sales(new_orders), "order_date")
    restate_dates(curated, gold, dates)
    return dates


def restate_loads(
    orders: DataFrame,
    silver: SilverTables,
    gold: GoldTables,
    loads: Collection[str | None],
) -> None:
    """Restate gold after merging bronze loads into silver, which can add or remove orders.

    Order dates come from bronze and from the timestamp corrections, because a date with no orders
    left no longer appears in the curated table. Such dates are deleted from gold.
    """
    if not loads:
        return
    timestamped = filter_field_valid_orders(orders)
    corrections = silver.amendments.corrections()
    timestamped = (
        timestamped if corrections is None else union_by_name(timestamped, corrections)
    )
    dates = distinct_values(
        timestamped.where(null_safe_isin("load_date", loads)),
        utc_day("order_timestamp"),
    )
    _rebuild(silver.curated, gold, null_safe_isin("order_date", dates), unique=True)


def backfill(
    curated: Table, gold: GoldTables, first_date: date, last_date: date
) -> None:
    """Rebuild an inclusive range of order dates, deleting dates that have no sales."""
    if first_date > last_date:
        raise ValueError(
            f"The range ends ({last_date}) before it starts ({first_date})"
        )
    _rebuild(curated, gold, F.col("order_date").between(first_date, last_date))


def _rebuild(
    curated: Table, gold: GoldTables, predicate: Column, unique: bool = False
) -> None:
    orders = curated.read().where(build_date_filter(curated, gold, predicate))
    _write_gold_tables(
        orders, gold, lambda table, df: table.replace_where(predicate, df), unique
    )


def _write_gold_tables(
    curated: DataFrame,
    gold: GoldTables,
    write: Callable[[Table, DataFrame], None],
    unique: bool = False,
) -> None:
    def write_and_refresh(table: Table, df: DataFrame) -> None:
        write(table, df)
        refresh_registered_tables(table)

    def write_tables(build_df: Callable[[StructType], DataFrame]) -> None:
        tasks = (
            partial(write_and_refresh, table, build_df(table.schema)) for table in gold
        )
        run_concurrently(curated.sparkSession, *tasks)

    if not unique:
        write_tables(partial(gold_rows, curated))
        return
    # Order counts are additive when ids are unique, so both tables can be rolled up from one scan.
    with cached(
        compute_subtotals(curated, gold.daily_product_sales.schema)
    ) as subtotals:
        write_tables(partial(rolled_up, subtotals))


def refresh_net_sales(orders: DataFrame, products: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with sales net of cancellations.

    A full overwrite is needed because a cancellation can leave a past date with no orders.
    """
    table.replace(compute_net_sales(orders, products, table.schema))
