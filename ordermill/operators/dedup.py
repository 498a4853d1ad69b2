"""Deduplication by key. Rows that tie on all sort columns are treated as interchangeable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.bloom import build_bounded_filter
from ordermill.operators.skew import (
    GroupingSpec,
    key_window,
    get_salt_bucket_count,
    salt,
)
from ordermill.sources.workspace import materialize

SortOrder = Sequence[str | Column]

_FINAL_SALT_BUCKET = -1


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based rank in ``rank_col``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so each input task emits
    at most ``k`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(key_window(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def keep_first(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key."""
    return top_k_per_key(rows, keys, order, 1, "_place").drop("_place")


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by ``order`` ascending, nulls first."""
    return keep_first(rows, keys, [F.desc_nulls_last(name) for name in order])


def flag_repeats(
    rows: DataFrame, groups: GroupingSpec, order: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag duplicates without dropping them: ``flag_col`` is true on all but each key's first row.

    Non-skewed keys need one shuffle. Hot keys are salted and ranked in two stages: within each
    salt bucket, then across the first rows of all buckets.
    """

    def is_duplicate(*salt_cols: str) -> Column:
        return (
            F.row_number().over(key_window(*groups.keys, *salt_cols).orderBy(*order))
            > 1
        )

    def flag_with_salting(hot_df: DataFrame) -> DataFrame:
        return (
            hot_df.withColumn(
                "_lane", salt(order, get_salt_bucket_count(hot_df.sparkSession))
            )
            .withColumn(
                "_lane",
                F.when(is_duplicate("_lane"), F.col("_lane")).otherwise(
                    _FINAL_SALT_BUCKET
                ),
            )
            .withColumn(
                flag_col, is_duplicate("_lane") | (F.col("_lane") != _FINAL_SALT_BUCKET)
            )
            .drop("_lane")
        )

    return groups.route(
        rows, lambda df: df.withColumn(flag_col, is_duplicate()), flag_with_salting
    )


def flag_rare_repeats(
    rows: DataFrame, groups: GroupingSpec, order: Sequence[str], flag_col: str
) -> DataFrame:
    """Like ``flag_repeats``, for a single, mostly unique key column. Scans the input three times.

    Only the key column is shuffled to find duplicate keys. A Bloom filter of those keys has no false
    negatives, so the rows it rules out are unique and skip the shuffle.
    """
    (key,) = groups.keys
    duplicate_keys = materialize(
        rows.groupBy(key).count().where("count > 1").select(key), "repeated"
    )
    bloom = build_bounded_filter(duplicate_keys, key)
    flagged = flag_repeats(bloom.possible_members(rows, key), groups, order, flag_col)
    return flagged.unionByName(
        bloom.certain_strangers(rows, key).withColumn(flag_col, F.lit(False))
    )
