"""Audits of curated orders and of the gold tables built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import is_finite, round_to_cents
from ordermill.functions.times import parse_day
from ordermill.operators.joins import join_dimension, union_by_name
from ordermill.operators.medians import compute_exact_medians
from ordermill.plans.products import build_product_master
from ordermill.plans.sales import is_sale, filter_sales, total_sales
from ordermill.sources.lake import GoldTables


def compute_arrival_lateness(curated: DataFrame) -> DataFrame:
    """Aggregate sales by days from order date to load date, with the cumulative share of rows."""
    per_load = (
        filter_sales(curated)
        .groupBy("order_date", "load_date")
        .agg(F.count("*").alias("rows"), F.sum("order_amount").alias("order_amount"))
    )
    per_delay = (
        per_load.withColumn(
            "days_late", F.datediff(parse_day(F.col("load_date")), "order_date")
        )
        .dropna(subset="days_late")
        .groupBy("days_late")
        .agg(
            F.sum("rows").alias("order_rows"),
            F.count("*").alias("order_dates"),
            total_sales(),
        )
    )
    # One row per days_late value, so the window stays small regardless of table size.
    delay_window = Window.partitionBy(F.col("days_late").isNull())
    cumulative_rows = F.sum("order_rows").over(delay_window.orderBy("days_late"))
    return per_delay.withColumn(
        "arrived_share", cumulative_rows / F.sum("order_rows").over(delay_window)
    )


def reconcile_gold(curated: DataFrame, gold: GoldTables) -> DataFrame:
    """Compare daily quantity and sales totals in silver with both stored gold tables."""
    sale_count = F.count_if(is_sale())
    source_totals = [
        curated.groupBy("order_date").agg(
            F.count("*").alias("curated_rows"),
            (F.count("*") - sale_count).alias("dropped_rows"),
            (sale_count - F.count_distinct(F.when(is_sale(), F.col("order_id")))).alias(
                "repeated_rows"
            ),
            F.sum(F.when(is_sale(), F.col("quantity"))).alias("silver_quantity"),
            F.sum(F.when(is_sale(), F.col("order_amount"))).alias("silver_sales"),
        )
    ]
    for source, table in zip(("product", "category"), gold):
        totals = table.read().select("order_date", "total_quantity", "total_sales")
        source_totals.append(
            totals.toDF("order_date", f"{source}_quantity", f"{source}_sales")
        )

    def sum_column(name: str) -> Column:
        total = F.zeroifnull(F.sum(name))
        return (round_to_cents(total) if name.endswith("_sales") else total).alias(name)

    measure_columns = [
        f"{source}_{measure}"
        for measure in ("quantity", "sales")
        for source in ("silver", "product", "category")
    ]
    totals = map(
        sum_column, ["curated_rows", "dropped_rows", "repeated_rows", *measure_columns]
    )
    return union_by_name(*source_totals).groupBy("order_date").agg(*totals)


def find_late_arriving_products(curated: DataFrame, products: DataFrame) -> DataFrame:
    """Find products sold before their first complete record was loaded, and total those sales."""
    daily_sales = (
        filter_sales(curated)
        .groupBy("product_id", "order_date")
        .agg(F.count("*").alias("rows"), F.sum("order_amount").alias("order_amount"))
    )
    listed_on = parse_day(F.col("load_date")).alias("listed_on")
    listing_dates = build_product_master(products).select("product_id", listed_on)
    return (
        join_dimension(daily_sales, listing_dates, "product_id", how="inner")
        .where(F.col("order_date") < F.col("listed_on"))
        .groupBy("product_id", "listed_on")
        .agg(
            F.datediff("listed_on", F.min("order_date")).alias("days_unlisted"),
            F.sum("rows").alias("order_rows"),
            total_sales(),
        )
    )


def find_price_outliers(
    curated: DataFrame, factor: float = 10, min_rows: int = 5
) -> DataFrame:
    """Find orders priced above ``median * factor`` or below ``median / factor``, per product."""
    price = F.col("unit_price")
    median = F.col("median")
    priced_orders = curated.where(
        F.col("product_id").isNotNull() & (price > 0) & is_finite(price)
    )
    medians = compute_exact_medians(priced_orders, "product_id", "unit_price").where(
        F.col("rows") >= min_rows
    )
    return (
        join_dimension(priced_orders, medians, "product_id", how="inner")
        .where((price > median * factor) | (price < median / factor))
        .select(
            "order_id",
            "product_id",
            "order_date",
            price,
            median.alias("median_price"),
            (price / median).alias("price_ratio"),
        )
    )
