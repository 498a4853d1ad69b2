"""Sketch and model queries. Their results are approximate, so they have no SQL equivalents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import is_filled
from ordermill.models.cancellations import score_cancellations
from ordermill.models.categories import suggest_categories
from ordermill.models.demand import forecast_demand
from ordermill.models.recommendations import recommend_products
from ordermill.models.segments import segment_customers
from ordermill.operators.bloom import build_filter, probe_filter
from ordermill.queries.common import (
    ORDER_HISTORY_END,
    PRODUCT_HISTORY_END,
    bronze_orders,
    bronze_products,
    curated_orders,
    is_loaded_by,
)
from ordermill.reports import estimates
from ordermill.sources.lake import Lake
from ordermill.sources.workspace import materialize


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches per category, then estimate distinct customers over longer periods."""
    lake = Lake.scratch(spark)
    sketch_table = lake.table(
        "gold", "customer_sketches", estimates.CUSTOMER_SKETCHES, "order_month"
    )
    sketch_table.replace(
        estimates.build_customer_sketches(curated_orders(spark, folder))
    )
    return estimates.estimate_distinct_customers(sketch_table.read())


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order amount percentiles per category."""
    return estimates.estimate_amount_percentiles(curated_orders(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the best-selling products in bronze orders without counting every product."""
    return estimates.estimate_best_sellers(bronze_orders(spark, folder))


def approx_seen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Check order ids from new loads against a stored Bloom filter of historical order ids."""
    orders = bronze_orders(spark, folder).where(is_filled("order_id"))
    is_historical = is_loaded_by(ORDER_HISTORY_END)
    bloom_filter = materialize(
        build_filter(orders.where(is_historical), "order_id"), "seen-orders"
    )
    new_ids = (
        orders.where(~is_historical)
        .groupBy("order_id")
        .agg(F.count("*").alias("new_rows"))
    )
    return probe_filter(new_ids, "order_id", bloom_filter, "maybe_seen")


def category_demand_forecast(
    spark: SparkSession, folder: str, last_training_day: date = date(2026, 1, 17)
) -> DataFrame:
    """Forecast two weeks of orders per category, with actuals for comparison."""
    return forecast_demand(curated_orders(spark, folder), last_training_day)


def cancellation_risk(
    spark: SparkSession, folder: str, first_scored_day: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the cancellation probability of newer orders with a model trained on older ones."""
    return score_cancellations(curated_orders(spark, folder), first_scored_day)


def predict_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for new products and for products with a missing category."""
    return suggest_categories(
        bronze_products(spark, folder), is_loaded_by(PRODUCT_HISTORY_END)
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(curated_orders(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top ten products for each customer, excluding those already purchased."""
    return recommend_products(curated_orders(spark, folder))
