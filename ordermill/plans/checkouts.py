"""Orders from a source that sends one nested record per checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.flatten import flatten
from ordermill.plans.orders import derive_measures, filter_field_valid_orders
from ordermill.plans.sales import aggregate_totals


def flatten_checkouts(checkouts: DataFrame) -> DataFrame:
    """Return one raw row per basket entry; a checkout without entries keeps one row."""
    return flatten(checkouts, expand={"basket": "entry_no"})


def extract_checkout_lines(checkouts: DataFrame) -> DataFrame:
    """Return the basket entries of deduplicated checkouts, using the order feed's column names."""
    entries = flatten_checkouts(checkouts.distinct()).dropna(subset="entry_no")
    return entries.toDF(*(name.removeprefix("basket_") for name in entries.columns))


def sales_by_coupon(checkouts: DataFrame) -> DataFrame:
    """Aggregate valid order lines by coupon code; a null code means no coupon.

    A checkout counts in full under each of its codes, so totals are not additive across coupons.
    """
    codes = F.explode_outer(F.array_distinct(F.array_compact("coupons")))
    sales = derive_measures(
        filter_field_valid_orders(extract_checkout_lines(checkouts))
    ).withColumn("coupon", codes)
    average = F.col("total_sales") / F.col("total_orders")
    return aggregate_totals(sales, "coupon").withColumn("average_order_value", average)
