"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordermill import schemas
from ordermill.functions.numbers import is_finite
from ordermill.functions.text import is_filled

CUSTOMER_SKETCHES = schemas.build_schema(
    schemas.CATEGORY_SALES_KEY,
    order_rows=schemas.LONG,
    sketch=BinaryType(),
    order_month=schemas.STRING,
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_TASK_COUNT = 512


def build_customer_sketches(curated_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each day and category."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _REGISTER_BITS)
    return (
        curated_df.dropna(subset=["customer_id", "order_date"])
        .groupBy("order_date", "category")
        .agg(F.count("*").alias("order_rows"), sketch.alias("sketch"))
        .withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per category, by month and across the given sketches (``all``)."""
    return (
        sketches_df.withColumn(
            "period_name", F.explode(F.array("order_month", F.lit("all")))
        )
        .groupBy("category", "period_name")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_amount_percentiles(
    curated_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amounts for each category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx(
        "order_amount", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        curated_df.where(is_finite(F.col("order_amount")))
        .groupBy("category")
        .agg(
            F.count("*").alias("order_rows"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_best_sellers(
    orders_df: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find products in at least ``min_share`` of order rows using a frequent-items sketch.

    The count error is less than ``max_error`` times the total row count, and products with a share
    below ``min_share - max_error`` are never returned.
    """
    # The sketch's error bound is 3.5 / num_counters of all rows; size it for half of max_error.
    num_counters = math.ceil(7 / max_error)
    num_candidates = min(num_counters, math.ceil(1 / (min_share - max_error)))
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {num_counters})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    # Merge in two stages so that no single task receives a sketch from every input split.
    merge_bucket = F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASK_COUNT)).alias(
        "lane"
    )
    return (
        orders_df.where(is_filled("product_id"))
        .select("product_id", merge_bucket)
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(top_items.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("product_id", "estimated_rows"), "total_rows")
        .where(
            F.col("estimated_rows") >= (min_share - max_error / 2) * F.col("total_rows")
        )
    )
