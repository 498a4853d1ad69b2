"""Forecast daily orders per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import join_dimension
from ordermill.plans.sales import filter_sales, total_orders
from ordermill.sources.workspace import materialize

# Lookback window for the demand level, and the factor used to clip days around its median.
_LEVEL_DAYS = 28
_LEVEL_CLIP = 1.4


def forecast_demand(
    curated: DataFrame, last_training_day: date, days: int = 14
) -> DataFrame:
    """Return forecast and actual orders per category for the days after ``last_training_day``.

    Total demand is the recent level times a weekday factor. Both use medians, so outliers such as
    promotions or outages do not carry over. The total is then allocated top-down by each category's
    recent share, which is more stable than fitting a model to each category's sparse orders.
    """
    daily = filter_sales(curated).groupBy("category", "order_date").agg(total_orders())
    daily = materialize(daily, "daily-orders")
    training = daily.where(F.col("order_date") <= last_training_day)
    age_days = F.datediff(F.lit(last_training_day), "order_date")

    days_ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    grid = (
        _category_shares(training.withColumn("age", age_days))
        .select("*", days_ahead)
        .withColumn("order_date", F.date_add(F.lit(last_training_day), "ahead"))
        .withColumn("weekday", F.dayofweek("order_date"))
    )
    forecast = join_dimension(
        grid, _forecast_weekday_demand(training, last_training_day), "weekday"
    )
    return join_dimension(forecast, daily, "category", "order_date").select(
        "category",
        "order_date",
        F.zeroifnull("total_orders").alias("actual_orders"),
        (F.col("share") * F.col("demand")).alias("forecast_orders"),
    )


def _category_shares(training: DataFrame) -> DataFrame:
    """Compute each non-null category's share of orders, weighted with a four-week half-life."""
    weight = F.sum(
        F.col("total_orders") * F.pow(F.lit(0.5), F.col("age") / _LEVEL_DAYS)
    )
    shares = (
        training.dropna(subset="category")
        .groupBy("category")
        .agg(weight.alias("weight"))
    )
    share = F.zeroifnull(F.try_divide("weight", training.select(weight).scalar()))
    return shares.select("category", share.alias("share"))


def _forecast_weekday_demand(training: DataFrame, last_training_day: date) -> DataFrame:
    """Forecast total orders across all categories for each day of the week."""
    date_spine = training.select(F.min("order_date").alias("first")).select(
        F.explode(F.sequence("first", F.lit(last_training_day))).alias("order_date")
    )
    # One row per calendar day, so these windows are small at any table size.
    global_window = Window.partitionBy(F.col("order_date").isNull())
    rolling_window = global_window.orderBy("order_date").rowsBetween(-3, 3)
    is_recent = F.datediff(F.lit(last_training_day), "order_date") < _LEVEL_DAYS
    median = F.median("adjusted").over(global_window)
    clipped = F.least(
        F.greatest("adjusted", median / _LEVEL_CLIP), median * _LEVEL_CLIP
    )
    fitted = (
        date_spine.unionByName(training, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(F.zeroifnull(F.sum("total_orders")).alias("orders"))
        .withColumn("weekday", F.dayofweek("order_date"))
        .withColumn(
            "ratio", F.try_divide("orders", F.avg("orders").over(rolling_window))
        )
        .withColumn("factor", F.median("ratio").over(Window.partitionBy("weekday")))
        .withColumn("adjusted", F.when(is_recent, F.try_divide("orders", "factor")))
        .withColumn("clipped", F.when(F.col("adjusted").isNotNull(), clipped))
    )
    level = F.zeroifnull(F.avg("clipped"))
    weekday_structs = (
        F.struct(
            F.lit(day).alias("weekday"),
            (
                level
                * F.coalesce(
                    F.max(F.when(F.col("weekday") == day, F.col("factor"))), F.lit(1)
                )
            ),
        )
        for day in range(1, 8)
    )
    forecast = fitted.agg(F.array(*weekday_structs).alias("week"))
    return forecast.select(F.inline("week").alias("weekday", "demand"))
