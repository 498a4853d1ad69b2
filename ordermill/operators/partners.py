"""Exact top-k co-occurring items, without enumerating every pair in large baskets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators import windows
from ordermill.operators.baskets import (
    Baskets,
    count_cooccurrences,
    join_within_baskets,
    small_basket_limit,
    find_equivalent_items,
    without_rare_items,
)
from ordermill.operators.dedup import top_k_per_key
from ordermill.operators.joins import join_dimension
from ordermill.sources.workspace import materialize, supersede

_SEARCH_GROWTH_FACTOR = 8


def find_top_cooccurring_items(
    basket_items: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Find the ``k`` partners that co-occur most often with each item.

    Expects materialized, distinct ``basket`` and ``item`` rows. Returns ``item``, ``partner``,
    their co-occurrence count (``shared``) and the partner's rank (``place``), ranked by descending
    count and then ascending id.
    """
    baskets = Baskets.split(without_rare_items(basket_items, min_shared))
    counts = baskets.count_small_pairs()
    if baskets.large is None:
        return _top_k_partners(
            _symmetrize_pairs(counts.where(F.col("shared") >= min_shared)), k
        )
    # A top-k partner either shares a small basket with the item or qualifies on large ones alone.
    combined_counts = baskets.add_large_counts(materialize(counts, "pairs"))
    candidates = _symmetrize_pairs(combined_counts).unionByName(
        _top_k_partners_in_large_baskets(baskets.large, k + 1, min_shared)
    )
    totals = candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared"))
    return _top_k_partners(
        totals.where(f"item != partner AND shared >= {min_shared}"), k
    )


def _top_k_partners(counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(counts, ["item"], [F.desc("shared"), "partner"], k, "place")


def _symmetrize_pairs(counts: DataFrame) -> DataFrame:
    reversed_pair = F.struct(
        F.col("partner").alias("item"), F.col("item").alias("partner")
    )
    return counts.select(
        F.inline(F.array(F.struct("item", "partner"), reversed_pair)), "shared"
    )


def _top_k_partners_in_large_baskets(
    large_baskets: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Find each item's top ``k`` partners in large baskets alone, possibly including itself.

    The search runs for one representative per class of equivalent items. Only the ``k`` smallest
    ids in a class can appear in any item's top ``k``.
    """
    items = find_equivalent_items(large_baskets, min_shared)
    candidates = top_k_per_key(items, ["twins"], ["item"], k, "twin_no")
    for name, order in (("by_reach", [F.desc("reach"), "item"]), ("by_id", ["item"])):
        candidates = windows.apply_global_windows(
            candidates, order, **{name: windows.row_number()}
        )
    candidates = materialize(candidates, "contenders")
    query_items = candidates.where(F.col("twin_no") == 1)
    top_k = _search(large_baskets, query_items, candidates, k, min_shared)
    per_class = join_dimension(top_k, query_items, "item").select(
        "twins", "partner", "shared"
    )
    return items.join(per_class, "twins").select("item", "partner", "shared")


def _search(
    large_baskets: DataFrame,
    query_items: DataFrame,
    candidates: DataFrame,
    k: int,
    min_shared: int,
) -> DataFrame:
    """Run the threshold algorithm of Fagin, Lotem and Naor (2003) for all query items at once.

    Candidates are scanned in growing batches from two lists: by descending support (``reach``) and
    by ascending id. No unscanned candidate has higher support than the next on the first list, or
    a smaller id than the next on the second. The search ends for a query item once its ``k``-th
    best partner outranks that bound.
    """
    depth = F.least("by_reach", "by_id")
    top_k = None
    scanned_depth = 0
    target_depth = small_basket_limit(large_baskets)
    while True:
        batch = candidates.where(depth.between(scanned_depth + 1, target_depth))
        partner_rows = join_dimension(
            large_baskets, batch, "item", how="inner"
        ).selectExpr("basket", "item AS partner", "reach AS partner_reach")
        cooccurrences = join_within_baskets(
            join_dimension(large_baskets, query_items, "item", how="inner"),
            partner_rows,
        )
        is_frequent = F.col("shared") >= min_shared
        if top_k is None:
            top_k = materialize(
                _top_k_partners(
                    count_cooccurrences(cooccurrences).where(is_frequent), k
                ),
                "partners",
            )
        else:
            eligible = cooccurrences.where(
                _can_enter_top_k(F.col("partner_reach"), F.col("partner"))
            )
            counts = (
                count_cooccurrences(eligible)
                .where(is_frequent)
                .unionByName(top_k.drop("place"))
            )
            top_k = supersede(top_k, _top_k_partners(counts, k), "partners")

        max_remaining_support, min_remaining_id = (
            candidates.where(depth > target_depth)
            .agg(F.max("reach"), F.min("item"))
            .first()
        )
        if min_remaining_id is None:
            return top_k
        thresholds = top_k.where(F.col("place") == k).selectExpr(
            "item", "struct(shared, partner) AS bar"
        )
        with_threshold = join_dimension(
            query_items.select("item", "reach"), thresholds, "item"
        )
        pending = with_threshold.where(
            _can_enter_top_k(F.lit(max_remaining_support), F.lit(min_remaining_id))
        )
        materialize_fn = (
            partial(supersede, query_items) if scanned_depth else materialize
        )
        query_items = materialize_fn(pending, "searchers")
        if query_items.isEmpty():
            return top_k
        scanned_depth = target_depth
        target_depth = target_depth * _SEARCH_GROWTH_FACTOR


def _can_enter_top_k(partner_support: Column, partner: Column) -> Column:
    """Check whether a partner could outrank an item's current ``k``-th best (``bar``), if any."""
    upper_bound = F.least("reach", partner_support)
    threshold = F.col("bar")
    wins_tie = (upper_bound == threshold.shared) & (partner < threshold.partner)
    return threshold.isNull() | (upper_bound > threshold.shared) | wins_tie
