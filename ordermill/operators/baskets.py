"""Item co-occurrence counting, with baskets split by size to limit pair explosion.

Small baskets yield a bounded number of pairs per row. Large baskets stay as item rows and are
probed for candidate pairs; only one item from each set of equivalent items is paired. Neither
path drops data, so the size limit affects performance, not results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_dimension
from ordermill.operators.skew import get_salt_bucket_count, get_task_count
from ordermill.sources.workspace import materialize

SMALL_BASKET_SETTING = "spark.ordermill.smallBasketItems"
DEFAULT_SMALL_BASKET_ITEMS = 200


def small_basket_limit(df: DataFrame) -> int:
    """Return the maximum number of items in a small basket, from the session config."""
    return int(
        df.sparkSession.conf.get(SMALL_BASKET_SETTING, str(DEFAULT_SMALL_BASKET_ITEMS))
    )


@dataclass(frozen=True)
class Baskets:
    """Distinct ``basket`` and ``item`` rows. Items are only paired within the same ``scope``."""

    small: DataFrame
    large: DataFrame | None = None
    scope: tuple[str, ...] = ()

    @classmethod
    def split(cls, basket_items: DataFrame, scope: tuple[str, ...] = ()) -> Baskets:
        """Split materialized rows by basket size; ``large`` is None if all baskets are small."""
        basket_keys = [*scope, "basket"]
        sizes = basket_items.groupBy(*basket_keys).count()
        oversized = sizes.where(F.col("count") > small_basket_limit(basket_items)).drop(
            "count"
        )
        if oversized.isEmpty():
            return cls(basket_items, None, scope)
        oversized = materialize(oversized, "oversized")
        large = materialize(
            join_dimension(basket_items, oversized, *basket_keys, how="left_semi"),
            "large",
        )
        return cls(
            join_dimension(basket_items, oversized, *basket_keys, how="left_anti"),
            large,
            scope,
        )

    def small_pairs(self) -> DataFrame:
        """Return one row per pair in each small basket, with ``item`` sorted before ``partner``."""
        items = F.sort_array(F.collect_list("item")).alias("items")
        return (
            self.small.groupBy(*self.scope, "basket")
            .agg(items)
            .select("*", F.posexplode("items").alias("at", "partner"))
            .withColumn("item", F.explode(F.slice("items", 1, F.col("at"))))
            .select(*self.scope, "basket", "item", "partner")
        )

    def count_small_pairs(self) -> DataFrame:
        """Count the small baskets containing each pair, as ``shared``."""
        return count_cooccurrences(self.small_pairs(), *self.scope)

    def large_reach(self) -> DataFrame:
        """Count the large baskets containing each item, as ``reach``."""
        return self.large.groupBy(*self.scope, "item").agg(F.count("*").alias("reach"))

    def find_in_large(self, pairs: DataFrame) -> DataFrame:
        """Return one row per given pair and large basket that contains it.

        Only baskets containing the less frequent item are probed for the other item.
        """
        scope, support = self.scope, self.large_reach()
        pairs = pairs.select(*scope, "item", "partner")
        for side in ("item", "partner"):
            ranked = support.select(
                *scope,
                F.col("item").alias(side),
                F.struct("reach", "item").alias(f"{side}_rank"),
            )
            pairs = join_dimension(pairs, ranked, *scope, side, how="inner")
        oriented = pairs.withColumns(
            {
                "rare": F.least("item_rank", "partner_rank")["item"],
                "common": F.greatest("item_rank", "partner_rank")["item"],
            }
        )
        candidates = oriented.join(
            self.large.withColumnRenamed("item", "rare"), [*scope, "rare"]
        )
        lookup = self.large.withColumnRenamed("item", "common")
        matches = join_dimension(
            candidates, lookup, *scope, "basket", "common", how="left_semi"
        )
        return matches.select(*scope, "basket", "item", "partner")

    def add_large_counts(self, counts: DataFrame) -> DataFrame:
        """Add large-basket co-occurrences to each given pair's ``shared`` count."""
        matches = (
            self.find_in_large(counts).drop("basket").withColumn("shared", F.lit(1))
        )
        pairs = counts.unionByName(matches).groupBy(*self.scope, "item", "partner")
        return pairs.agg(F.sum("shared").alias("shared"))


def without_rare_items(
    basket_items: DataFrame, min_support: int, *scope: str
) -> DataFrame:
    """Drop items in too few baskets for any pair to reach ``min_support``, and materialize the rest."""
    frequent = (
        basket_items.groupBy(*scope, "item")
        .count()
        .where(F.col("count") >= min_support)
    )
    return materialize(
        join_dimension(basket_items, frequent, *scope, "item", how="left_semi"),
        "members",
    )


def find_equivalent_items(large: DataFrame, min_support: int, *scope: str) -> DataFrame:
    """Return items in at least ``min_support`` baskets, with a 128-bit fingerprint of those baskets.

    Items with the same fingerprint (``twins``) have the same co-occurrence count with any other item.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    items = large.groupBy(*scope, "item").agg(
        F.count("*").alias("reach"), F.struct(*hashes).alias("twins")
    )
    return materialize(items.where(F.col("reach") >= min_support), "twins")


def count_cooccurrences(pairs: DataFrame, *scope: str) -> DataFrame:
    """Count ``shared`` baskets per ``item`` and ``partner``, given one row per pair and basket."""
    return pairs.groupBy(*scope, "item", "partner").agg(F.count("*").alias("shared"))


def join_within_baskets(
    items: DataFrame, partners: DataFrame, *scope: str
) -> DataFrame:
    """Join each ``item`` to the given ``partner`` rows of its basket.

    Items are salted, with a bucket count that scales with basket size, and partners are
    replicated to every salt bucket of their basket.
    """
    basket_keys = [*scope, "basket"]
    required_buckets = F.ceil(F.count("*") / small_basket_limit(items))
    bucket_counts = items.groupBy(*basket_keys).agg(
        F.least(
            required_buckets, F.lit(get_salt_bucket_count(items.sparkSession))
        ).alias("lanes")
    )
    salted = join_dimension(items, bucket_counts, *basket_keys).withColumn(
        "lane", F.pmod(F.xxhash64("item"), "lanes")
    )
    replicated = join_dimension(
        partners, bucket_counts, *basket_keys, how="inner"
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    # The join has a high fan-out, so its partition count must not be derived from its input size.
    salted = salted.repartition(
        get_task_count(items.sparkSession), *basket_keys, "lane"
    )
    return salted.join(replicated.hint("merge"), [*basket_keys, "lane"])
