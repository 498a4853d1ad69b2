"""Customer value, cohort retention and sessionization reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.calendar import date_span
from ordermill.operators.dedup import keep_first
from ordermill.operators.skew import key_window
from ordermill.plans.sales import (
    filter_sales,
    total_orders,
    total_quantity,
    total_sales,
)


def compute_customer_rfm(curated_df: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each customer."""
    sales_df = filter_sales(curated_df)
    activity_df = (
        sales_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            total_orders(),
            total_quantity(),
            total_sales(),
        )
    )
    recency = F.datediff(date_span(sales_df, "order_date")["last"], "last_order_date")
    return activity_df.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        recency.alias("recency_days"),
        "total_orders",
        "total_quantity",
        "total_sales",
    )


def compute_customer_value(curated_df: DataFrame) -> DataFrame:
    """Extend ``compute_customer_rfm`` with each customer's top category by spend."""
    category_spend_df = (
        filter_sales(curated_df)
        .dropna(subset=["customer_id", "category"])
        .groupBy("customer_id", F.col("category").alias("top_category"))
        .agg(total_sales())
    )
    top_category_df = keep_first(
        category_spend_df, ["customer_id"], [F.desc("total_sales"), "top_category"]
    )
    return compute_customer_rfm(curated_df).join(
        top_category_df.drop("total_sales"), "customer_id", "left"
    )


def compute_cohort_retention(curated_df: DataFrame) -> DataFrame:
    """Compute weekly customer retention by first-order cohort. Weeks start on Monday."""
    customer_weeks_df = curated_df.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id", F.trunc("order_date", "week").alias("week")
    )
    # Deduplicating to one row per customer and week keeps window partitions small, even for hot keys.
    active_counts_df = (
        customer_weeks_df.distinct()
        .withColumn("cohort_week", F.min("week").over(key_window("customer_id")))
        .groupBy("cohort_week", "week")
        .count()
    )
    # Fill gaps by expanding each active week to cover the inactive weeks that follow it.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    week_ranges_df = active_counts_df.withColumn(
        "last", date_span(customer_weeks_df, "week")["last"]
    ).withColumns(
        {
            "cohort_size": F.first("count").over(cohort_window),
            "until": F.coalesce(
                F.date_sub(F.lead("week").over(cohort_window), 7), "last"
            ),
        }
    )
    filled_weeks_df = week_ranges_df.withColumn(
        "idle_days",
        F.explode(F.sequence(F.lit(0), F.datediff("until", "week"), F.lit(7))),
    )
    active_customers = F.when(F.col("idle_days") == 0, F.col("count")).otherwise(0)
    cohort_age_days = F.datediff("week", "cohort_week") + F.col("idle_days")
    return filled_weeks_df.select(
        "cohort_week",
        (cohort_age_days / 7).cast("int").alias("weeks_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        (active_customers / F.col("cohort_size")).alias("retention"),
    )


def sessionize_orders(
    curated_df: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each customer's orders into sessions separated by at least ``session_gap``.

    The feed has one product per order, so a session approximates a checkout. Orders in the same
    tumbling window of length ``session_gap`` always share a session and are pre-aggregated, which
    limits even high-volume customers to one row per time bucket.
    """
    gap_micros = session_gap // timedelta(microseconds=1)
    order_micros = F.unix_micros("order_timestamp")
    buckets_df = (
        filter_sales(curated_df)
        .dropna(subset=["customer_id", "order_timestamp"])
        .groupBy("customer_id", order_micros - F.pmod(order_micros, F.lit(gap_micros)))
        .agg(
            F.min("order_timestamp").alias("first"),
            F.max("order_timestamp").alias("last"),
            F.count("*").alias("rows"),
            F.sum("quantity").alias("quantity"),
            F.sum("order_amount").alias("order_amount"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first")
    idle_micros = F.unix_micros("first") - F.unix_micros(
        F.lag("last").over(customer_window)
    )
    session_no = F.count_if(idle_micros >= gap_micros).over(customer_window) + 1
    return (
        buckets_df.withColumn("session_no", session_no)
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("rows").alias("order_rows"),
            total_quantity(),
            total_sales(),
        )
    )
