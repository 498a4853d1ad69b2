"""Category rankings, trends and anomaly detection.

All window functions here run over daily or monthly aggregates, so partition sizes depend on the
number of dates or categories, not on the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import to_cents
from ordermill.operators.calendar import fill_calendar
from ordermill.plans.sales import (
    order_month,
    filter_sales,
    total_orders,
    total_sales,
    aggregate_totals,
)


def _aggregate_daily(curated_df: DataFrame, measure) -> DataFrame:
    return filter_sales(curated_df).groupBy("order_date", "category").agg(measure)


def compare_categories(curated_df: DataFrame) -> DataFrame:
    """Compute each category's daily sales rank and share."""
    date_window = Window.partitionBy("order_date")
    sales_cents = to_cents(F.col("total_sales"))
    return _aggregate_daily(curated_df, total_sales()).withColumns(
        {
            "sales_rank": F.rank().over(date_window.orderBy(F.desc("total_sales"))),
            "sales_share": F.try_divide(
                sales_cents, F.sum(sales_cents).over(date_window)
            ),
        }
    )


def compute_moving_average(curated_df: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per category with a 7-day moving average and a 7-day lag."""
    category_window = Window.partitionBy("category").orderBy("order_date")
    return fill_calendar(
        _aggregate_daily(curated_df, total_sales()), "order_date", "category"
    ).withColumns(
        {
            "average_7d": F.avg("total_sales").over(category_window.rowsBetween(-6, 0)),
            "week_ago_sales": F.lag("total_sales", 7).over(category_window),
        }
    )


def compute_monthly_growth(curated_df: DataFrame) -> DataFrame:
    """Compute each category's monthly totals and sales growth over the previous calendar month."""
    category_window = Window.partitionBy("category").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(category_window) == F.add_months(
        "order_month", -1
    )
    return (
        aggregate_totals(filter_sales(curated_df), order_month(), "category")
        .withColumn(
            "previous_sales",
            F.when(is_consecutive, F.lag("total_sales").over(category_window)),
        )
        .withColumn("growth_factor", F.try_divide("total_sales", "previous_sales"))
    )


def detect_order_anomalies(
    curated_df: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Flag outliers in each category's daily order count by z-score against a trailing baseline."""
    baseline_window = (
        Window.partitionBy("category")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    order_count = F.col("total_orders").cast("decimal(15,0)")
    daily_df = fill_calendar(
        _aggregate_daily(curated_df, total_orders()), "order_date", "category"
    ).withColumns(
        {
            "days": F.count("*").over(baseline_window),
            "sum": F.sum(order_count).over(baseline_window),
            "squares": F.sum(order_count * order_count).over(baseline_window),
        }
    )
    # Square both sides and scale to integers to avoid rounding errors at the threshold.
    n = baseline_days
    scaled_deviation = n * order_count - F.col("sum")
    scaled_variance = n * F.col("squares") - F.col("sum") * F.col("sum")
    is_normal = (
        (n - 1) * scaled_deviation * scaled_deviation
        <= z_threshold**2 * n * scaled_variance
    )
    return daily_df.where(F.col("days") == n).select(
        "category",
        "order_date",
        "total_orders",
        (F.col("sum").cast("double") / n).alias("baseline_mean"),
        F.sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        F.when(is_normal, "none")
        .when(scaled_deviation > 0, "high")
        .otherwise("low")
        .alias("anomaly"),
    )
