"""Product rankings, ABC classification and sales trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import is_finite, round_to_cents, to_cents
from ordermill.operators import windows
from ordermill.operators.calendar import date_span
from ordermill.operators.dedup import top_k_per_key
from ordermill.operators.skew import key_window
from ordermill.plans.sales import (
    order_month,
    filter_sales,
    total_quantity,
    total_sales,
    aggregate_totals,
)

# Ad hoc Spark SQL query over the registered gold tables: returns each day's best-selling product
# per category and its share of that category's sales.
BEST_SELLER_SHARES_SQL = """
SELECT best.order_date, best.category, best.product_id, best.product_name,
       best.total_sales AS product_sales, whole.total_sales AS category_total,
       try_divide(best.total_sales, whole.total_sales) AS sales_share
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_date, category ORDER BY total_sales DESC, product_id, product_name
    ) AS place
    FROM daily_product_sales
) AS best
JOIN category_sales AS whole
  ON best.order_date = whole.order_date AND best.category <=> whole.category
WHERE best.place = 1
"""


def compute_sales_trend(curated_df: DataFrame) -> DataFrame:
    """Compute each product's daily totals and the change since its previous day with sales."""
    product_window = key_window("product_id").orderBy("order_date")
    return (
        filter_sales(curated_df)
        .groupBy("product_id", "order_date")
        .agg(total_quantity(), total_sales())
        .withColumns(
            {
                "previous_date": F.lag("order_date").over(product_window),
                "previous_sales": F.lag("total_sales").over(product_window),
            }
        )
        .withColumn(
            "sales_change",
            round_to_cents(F.col("total_sales") - F.col("previous_sales")),
        )
    )


def get_top_products(curated_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` products by sales for each month and category."""
    keys = ("order_month", "category")
    totals_df = aggregate_totals(
        filter_sales(curated_df), order_month(), "category", "product_id"
    )
    top_products_df = top_k_per_key(
        totals_df, keys, [F.desc("total_sales"), "product_id"], top_k, "sales_rank"
    )
    return top_products_df.select(
        *keys,
        "sales_rank",
        "product_id",
        "total_orders",
        "total_quantity",
        "total_sales",
    )


def assign_abc_classes(
    curated_df: DataFrame, a_threshold: float = 0.8, b_threshold: float = 0.95
) -> DataFrame:
    """Rank products by sales and assign ABC classes by the cumulative share of higher-ranked products."""
    sales = F.col("total_sales")
    product_sales_df = (
        filter_sales(curated_df)
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total_sales())
        .where((sales > 0) & is_finite(sales))
    )
    ranked_df = windows.apply_global_windows(
        product_sales_df,
        [sales.desc(), "product_id"],
        sales_rank=windows.row_number(),
        cents_through=windows.running_sum(to_cents(sales)),
        all_cents=windows.group_sum(to_cents(sales)),
    )
    prior_share = (F.col("cents_through") - to_cents(sales)) / F.col("all_cents")
    abc_class = (
        F.when(prior_share < a_threshold, "A")
        .when(prior_share < b_threshold, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        sales,
        "sales_rank",
        (F.col("cents_through") / F.col("all_cents")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def fit_linear_trend(curated_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each product's daily quantity over the full date range.

    Days without sales contribute zero to the regression sums, so no gap filling is needed.
    """
    sales_df = filter_sales(curated_df)
    day_index = F.datediff("order_date", "span.first").cast("long")
    stats_df = (
        sales_df.dropna(subset="product_id")
        .withColumn("span", date_span(sales_df, "order_date"))
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_date").cast("int").alias("selling_days"),
            total_quantity(),
            F.sum((day_index * F.col("quantity")).cast("double")).alias("moment"),
            F.max(F.datediff("span.last", "span.first") + 1.0).alias("days"),
        )
    )
    n = F.col("days")
    sum_y = F.col("total_quantity")
    sum_xy = F.col("moment")
    slope = (12 * sum_xy - 6 * (n - 1) * sum_y) / (n * (n * n - 1))
    intercept = ((4 * n - 2) * sum_y - 6 * sum_xy) / (n * (n + 1))
    return stats_df.select(
        "product_id",
        "selling_days",
        "total_quantity",
        F.when(n > 1, F.round(slope, 6)).alias("slope"),
        F.when(n > 1, F.round(intercept, 6)).alias("intercept"),
    )
