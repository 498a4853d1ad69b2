"""Level-wise frequent itemset mining up to a given itemset size.

A frequent itemset is a frequent pair among the baskets that contain its other items. Each level
therefore runs the same pair search, scoped to the itemset prefixes from the previous level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.baskets import (
    Baskets,
    count_cooccurrences,
    join_within_baskets,
    find_equivalent_items,
    without_rare_items,
)
from ordermill.operators.joins import join_dimension
from ordermill.sources.workspace import materialize, supersede


def find_frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_baskets: int
) -> DataFrame:
    """Find frequent itemsets of two or more items.

    Expects materialized, distinct ``basket`` and ``item`` rows. Returns ``items``, sorted in
    ascending order, and ``baskets``, the number of baskets that contain all of them.
    """
    scope, levels = (), []
    for size in range(2, max_size + 1):
        baskets = Baskets.split(
            without_rare_items(basket_items, min_baskets, *scope), scope
        )
        small_pairs = baskets.small_pairs()
        small_pairs = (
            materialize(small_pairs, "pairs") if size < max_size else small_pairs
        )
        pairs = materialize(
            _find_frequent_pairs(baskets, small_pairs, min_baskets), "sets"
        )
        items = F.array(*scope, "item", "partner").alias("items")
        levels.append(pairs.select(items, F.col("shared").alias("baskets")))
        if size < max_size:
            scope = (*scope, f"item_{size - 1}")
            supporting = _find_supporting_baskets(baskets, small_pairs, pairs).toDF(
                *scope, "basket", "item"
            )
            basket_items = supersede(small_pairs, supporting, "holders")
    return reduce(DataFrame.unionByName, levels)


def _find_frequent_pairs(
    baskets: Baskets, small_pairs: DataFrame, min_baskets: int
) -> DataFrame:
    counts = count_cooccurrences(small_pairs, *baskets.scope)
    if baskets.large is not None:
        counts = (
            baskets.add_large_counts(materialize(counts, "pairs"))
            .unionByName(_find_frequent_pairs_in_large_baskets(baskets, min_baskets))
            .groupBy(*baskets.scope, "item", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    return counts.where(F.col("shared") >= min_baskets)


def _find_frequent_pairs_in_large_baskets(
    baskets: Baskets, min_baskets: int
) -> DataFrame:
    """Find pairs that meet the minimum support in large baskets alone.

    Pairs are counted using one representative per class of equivalent items. Only the frequent
    pairs are expanded back into individual items.
    """
    scope = baskets.scope
    items = find_equivalent_items(baskets.large, min_baskets, *scope)
    representatives = items.groupBy(*scope, "twins").agg(F.min("item").alias("item"))
    representatives = materialize(representatives, "speakers")
    rows = join_dimension(
        baskets.large, representatives, *scope, "item", how="left_semi"
    )
    cooccurrences = join_within_baskets(
        rows, rows.withColumnRenamed("item", "partner"), *scope
    )
    counts = count_cooccurrences(cooccurrences.where("item <= partner"), *scope)
    pairs = counts.where(F.col("shared") >= min_baskets)
    class_members = join_dimension(
        items.withColumnRenamed("item", "twin"), representatives, *scope, "twins"
    )
    for side in ("item", "partner"):
        lookup = class_members.select(
            *scope, F.col("item").alias(side), F.col("twin").alias(f"{side}_twin")
        )
        pairs = pairs.join(lookup, [*scope, side])
    pair_cols = "item_twin", "partner_twin"
    return pairs.where("item != partner OR item_twin < partner_twin").select(
        *scope,
        F.least(*pair_cols).alias("item"),
        F.greatest(*pair_cols).alias("partner"),
        "shared",
    )


def _find_supporting_baskets(
    baskets: Baskets, small_pairs: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Find the baskets that contain each frequent pair.

    At the next level, the pair's first item extends the scope and its second becomes ``item``.
    """
    supporting = join_dimension(
        small_pairs, pairs, *baskets.scope, "item", "partner", how="left_semi"
    )
    if baskets.large is not None:
        supporting = supporting.unionByName(baskets.find_in_large(pairs))
    return supporting.select(*baskets.scope, "item", "basket", "partner")
