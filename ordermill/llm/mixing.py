"""Mixing sources to target weights by systematic sampling, with built-in functions only.

Every document of a source expects the same number of copies. These numbers are summed along the
source, one random offset is added, and a document is emitted once for each integer that its step
of the sum crosses. It therefore gets its expectation rounded up or down. The sum runs in order of
size, so the rounding errors cancel: a source misses its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import as_row_struct, text_or_empty, word_count
from ordermill.operators import windows
from ordermill.sources.workspace import materialize

# Expected copies are summed as whole multiples of 1 / _UNIT, so sums are exact in any grouping.
_FIXED_POINT_SCALE = 1 << 40
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``volume`` times the corpus's words, and no source over ``max_repeats`` times.

    ``weight`` is a positive expression over a source's ``source``, ``source_size`` and ``place``,
    its position from 0 by code point with null last. What a source cannot supply is shared among
    the others by weight.
    """

    weight: Column
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def cyclic_weights(*weights: float) -> Column:
    """These weights for the sources in turn, starting over when they run out."""
    return F.lit(list(map(float, weights)))[(F.col("place") % len(weights)).cast("int")]


def plan_mix(
    docs: DataFrame, recipe: MixConfig, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """For each input ``row``: its ``size``, ``source_size``, source's ``target`` and ``copies``.

    Sizes are in words of the whole text. A null or empty text has none, and is drawn like any other
    unless its whole source has none. Null is a source and an id like any other. Repeated rows each
    count and are each drawn. Ties in size are ordered by a seeded hash, so reruns agree however the
    table is partitioned. The struct ``row`` holds the columns in ``keep``, whatever their names;
    no other is shuffled. An empty table gives an empty plan.
    """
    identity = F.struct(
        "doc_id", "source", F.xxhash64("text").alias("text_hash")
    ).alias("identity")
    size = word_count(text_or_empty()).alias("size")
    counted = docs.groupBy(identity, size).agg(F.count("*").alias("repeats"))
    distinct = materialize(
        counted.withColumn("source", F.col("identity.source")), "sizes"
    )
    steps = _steps(distinct, compute_source_targets(distinct, recipe), recipe.seed)

    placed = docs.select(as_row_struct(keep), identity).join(steps, "identity")
    numbered = placed.where("repeats = 1").withColumn("repeat", F.col("repeats"))
    if not distinct.where("repeats > 1").isEmpty():
        repeated = windows.apply_large_group_windows(
            placed.where("repeats > 1"), ["identity"], [], repeat=windows.row_number()
        )
        numbered = numbered.unionByName(repeated)
    end = F.col("base") + F.col("repeat") * F.col("step")
    copies = _from_fixed_point(end) - _from_fixed_point(end - F.col("step"))
    return numbered.select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The input rows, unchanged, each as often as ``plan_mix`` says."""
    drawn = plan_mix(docs, recipe, keep=docs.columns)
    once_per_copy = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return drawn.select("row", once_per_copy).select("row.*")


def compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from rows of ``source``, ``size``, ``repeats``.

    Each source gets its weight times a common level, or its cap if that is less. Capping the first
    so many sources, in the order in which they fill up, and sharing the rest never overstates the
    level, and the right number of them gives it exactly. There may be any number of sources.
    """
    words = F.sum(F.col("size") * F.col("repeats")).alias("source_size")
    sources = windows.apply_global_windows(
        sizes.groupBy("source").agg(words),
        [F.asc_nulls_last("source")],
        place=windows.row_number(),
        total=windows.group_sum(F.col("source_size")),
    ).withColumn("place", F.col("place") - 1)
    weight = F.when(recipe.weight > 0, recipe.weight.cast("double")).otherwise(
        F.raise_error("Every source needs a positive weight")
    )
    cap = F.col("source_size") * recipe.max_repeats
    filling = windows.apply_global_windows(
        sources.withColumns({"weight": weight, "cap": cap}),
        [F.col("cap") / F.col("weight"), "place"],
        capped=windows.running_sum(F.col("cap")),
        spent=windows.running_sum(F.col("weight")),
        weights=windows.group_sum(F.col("weight")),
    )
    words_left = recipe.volume * F.col("total") - (F.col("capped") - F.col("cap"))
    weight_left = F.col("weights") - F.col("spent") + F.col("weight")
    level = filling.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), level * F.col("weight")).alias(
        "target"
    )
    return filling.select("source", "source_size", target)


def _steps(distinct: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each distinct row's expected copies, ``step``, and the offset sum before it, ``base``."""
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    rates = targets.withColumn(
        "step", F.round(rate * _FIXED_POINT_SCALE).cast(_EXACT_DECIMAL_TYPE)
    )
    rates = materialize(rates.withColumnRenamed("source", "of"), "targets")
    expected = F.col("step") * F.col("repeats")
    summed = windows.apply_large_group_windows(
        distinct.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of"),
        ["source"],
        ["size", F.xxhash64(F.lit(seed), "identity"), "identity"],
        reached=windows.running_sum(expected),
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), _FIXED_POINT_SCALE)
    base = (F.col("reached") - expected + offset).alias("base")
    return summed.select(
        "identity", "repeats", "size", "source_size", "target", "step", base
    )


def _from_fixed_point(amount: Column) -> Column:
    return F.call_function(
        "div", amount, F.lit(_FIXED_POINT_SCALE).cast(_EXACT_DECIMAL_TYPE)
    )
