"""Store-wide KPIs and sales rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import round_to_cents
from ordermill.operators.joins import union_by_name
from ordermill.plans.orders import VALID_STATUSES
from ordermill.plans.sales import (
    order_month,
    filter_sales,
    total_orders,
    total_quantity,
    total_sales,
)


def _distinct_customer_count() -> Column:
    return F.count_distinct("customer_id").alias("customers")


def build_daily_dashboard(curated_df: DataFrame) -> DataFrame:
    """Compute daily orders, customers, sales by status, month-to-date sales and average order value."""
    status = F.when(
        F.col("order_status").isin(*VALID_STATUSES), F.col("order_status")
    ).otherwise("other")

    def sum_sales_for_status(status_name: str) -> Column:
        amount = F.when(status == status_name, F.col("order_amount")).otherwise(0.0)
        return round_to_cents(F.sum(amount)).alias(f"{status_name}_sales")

    daily_df = (
        filter_sales(curated_df)
        .groupBy("order_date")
        .agg(
            total_orders(),
            _distinct_customer_count(),
            total_sales(),
            *map(sum_sales_for_status, (*VALID_STATUSES, "other")),
            F.sum("order_amount").alias("unrounded"),
        )
    )
    month_to_date_window = Window.partitionBy(F.trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return daily_df.withColumns(
        {
            "month_to_date_sales": round_to_cents(
                F.sum("unrounded").over(month_to_date_window)
            ),
            "average_order_value": F.col("total_sales") / F.col("total_orders"),
        }
    ).drop("unrounded")


def build_management_rollup(curated_df: DataFrame) -> DataFrame:
    """Roll up sales by month, category and brand; ``detail_level`` is a row's grouping key count."""
    keys = ("order_month", "category", "brand")
    level = (F.lit(len(keys)) - F.bit_count(F.grouping_id())).alias("detail_level")
    sales_df = filter_sales(curated_df).select("*", order_month())
    totals_df = sales_df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("quantity", "order_amount"))
    )
    # Use separate rollups: two distinct counts in one would expand each input row into twelve.
    rollup_dfs = (
        totals_df.rollup(*keys).agg(level, total_quantity(), total_sales()),
        sales_df.select(*keys, "order_id").rollup(*keys).agg(level, total_orders()),
        sales_df.select(*keys, "customer_id")
        .distinct()
        .rollup(*keys)
        .agg(level, _distinct_customer_count()),
    )
    measures = "total_orders", "total_quantity", "total_sales", "customers"
    return (
        union_by_name(*rollup_dfs)
        .groupBy("detail_level", *keys)
        .agg(*(F.max(c).alias(c) for c in measures))
    )
