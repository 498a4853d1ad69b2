"""Predict a product's category from its name and brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import blank_to_null, trim_and_lower
from ordermill.operators.dedup import keep_first
from ordermill.operators.joins import join_dimension
from ordermill.plans.products import ARRIVAL
from ordermill.schemas import RAW_PRODUCTS
from ordermill.sources.workspace import materialize


def _extract_features() -> Column:
    """Explode the brand and distinct name tokens, skipping tokens with digits (model numbers)."""
    tokens = F.filter(
        F.split(trim_and_lower("product_name"), r"\s+"),
        lambda token: ~token.rlike(r"\d"),
    )
    features = F.array_append(
        tokens, F.concat(F.lit("brand "), trim_and_lower("brand"))
    )
    return F.explode(F.array_distinct(F.array_compact(features))).alias("clue")


def _compute_feature_votes(training: DataFrame, class_counts: DataFrame) -> DataFrame:
    observed = (
        training.select("category", _extract_features())
        .groupBy("clue", "category")
        .count()
    )
    totals = observed.groupBy("clue").agg(F.sum("count").alias("total"))
    expected = F.col("total") * (
        F.col("size") / class_counts.select(F.sum("size")).scalar()
    )
    excess = F.greatest(F.col("count") - expected, F.lit(0)) / (F.col("total") + 1)
    votes = join_dimension(
        join_dimension(observed, totals, "clue"), class_counts, "category"
    ).select("clue", "category", F.pow(excess, 2).cast("decimal(8,7)").alias("vote"))
    return materialize(votes, "votes").where(F.col("vote") > 0)


def suggest_categories(products: DataFrame, is_trusted: Column) -> DataFrame:
    """Train on categorised products matching ``is_trusted`` and predict categories for the rest.

    Products are deduplicated to their first bronze row with a name. Each feature votes for the
    categories in which it occurs more often than expected by chance. The vote is the squared
    excess, so one predictive token outweighs several weak ones. Votes are stored as a table, so
    they scale with the vocabulary. Products with no predictive feature get the most common category.
    """
    cleaned = products.withColumns(
        {name: blank_to_null(name) for name in RAW_PRODUCTS.names}
    )
    with_name = cleaned.dropna(subset=["product_id", "product_name"])
    deduped = keep_first(with_name, ["product_id"], ARRIVAL)
    is_training = (is_trusted & F.col("category").isNotNull()).eqNullSafe(True)
    deduped = materialize(
        deduped.select(*RAW_PRODUCTS.names, is_training.alias("is_example")), "named"
    )
    training = deduped.where("is_example")
    to_predict = deduped.where("NOT is_example")

    class_counts = training.groupBy("category").agg(F.count("*").alias("size"))
    category_scores = (
        to_predict.select("product_id", _extract_features())
        .join(_compute_feature_votes(training, class_counts), "clue")
        .groupBy("product_id", F.col("category").alias("elected"))
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = keep_first(
        category_scores, ["product_id"], [F.desc("votes"), "elected"]
    )
    most_common = class_counts.select(
        F.min(F.struct(-F.col("size"), "category"))["category"]
    ).scalar()
    return join_dimension(to_predict, predictions, "product_id").select(
        "product_id",
        F.col("category").alias("given_category"),
        F.coalesce("elected", most_common).alias("predicted_category"),
    )
