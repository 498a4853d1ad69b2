"""Market basket analysis. A basket is the set of products a customer ordered on one day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.joins import join_dimension
from ordermill.operators.partners import find_top_cooccurring_items
from ordermill.sources.workspace import materialize


def _build_basket_items(curated_df: DataFrame) -> DataFrame:
    items_df = curated_df.dropna(
        subset=["customer_id", "order_date", "product_id"]
    ).select(
        F.concat_ws(" ", "order_date", "customer_id").alias("basket"),
        F.col("product_id").alias("item"),
    )
    return materialize(items_df.distinct(), "baskets")


def _basket_count(items_df: DataFrame) -> Column:
    return items_df.select(F.count_distinct("basket")).scalar()


def find_products_bought_together(
    curated_df: DataFrame, top_k: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return the top co-occurring products for each product, with confidence and lift."""
    items_df = _build_basket_items(curated_df)
    pairs_df = find_top_cooccurring_items(items_df, top_k, min_baskets)
    item_counts_df = items_df.groupBy("item").count()
    for join_key in ("item", "partner"):
        pairs_df = join_dimension(
            pairs_df, item_counts_df.toDF(join_key, f"{join_key}_baskets"), join_key
        )
    confidence = F.col("shared") / F.col("item_baskets")
    return pairs_df.select(
        F.col("item").alias("product_id"),
        F.col("place").alias("partner_rank"),
        F.col("partner").alias("partner_id"),
        F.col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        (confidence / (F.col("partner_baskets") / _basket_count(items_df))).alias(
            "lift"
        ),
    )


def find_frequent_bundles(
    curated_df: DataFrame, max_size: int = 4, min_baskets: int = 3
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that occur in at least ``min_baskets`` baskets."""
    items_df = _build_basket_items(curated_df)
    return find_frequent_itemsets(items_df, max_size, min_baskets).select(
        *(F.get("items", i).alias(f"product_{i + 1}") for i in range(max_size)),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / _basket_count(items_df)).alias("support"),
    )
