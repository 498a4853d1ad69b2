"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key's hash selects one row of eight
64-bit words and sets one bit in each. It is built with an aggregation and probed with an equi-join
on a uniformly distributed block index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import quoted

BYTES_SETTING = "spark.ordermill.bloomFilterBytes"
DEFAULT_BYTES = 64 * 1024 * 1024

# Gives a false positive rate of about 0.1%.
_BITS_PER_KEY = 16

_WORDS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask_exprs(key: str) -> dict[str, str]:
    """Build SQL for the key's bit mask in each word, using six bits of a second hash per word."""
    hash_expr = f"xxhash64('bits', {quoted(key)})"
    return {
        word: f"(1L << int(({hash_expr} >> {6 * i}) & 63))"
        for i, word in enumerate(_WORDS)
    }


def _all_bits_set(key: str) -> Column:
    return F.expr(
        " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _bit_mask_exprs(key).items()
        )
    )


def _required_blocks(num_keys: int) -> int:
    return max(1, math.ceil(num_keys * _BITS_PER_KEY / _BLOCK_BITS))


def _build_blocks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    words = (
        F.expr(f"bit_or({mask}) AS {word}")
        for word, mask in _bit_mask_exprs(key).items()
    )
    return df.groupBy(_block_index(key, num_blocks).alias("block")).agg(*words)


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a storable Bloom filter table over a column, using two bytes per value."""
    num_blocks = _required_blocks(df.count())
    return _build_blocks(df, key, num_blocks).withColumn(
        "blocks", F.lit(num_blocks).cast("long")
    )


def probe_filter(df: DataFrame, key: str, bloom: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for every key in the filter and for rare false positives."""
    metadata = bloom.select("blocks").first()
    block = _block_index(key, metadata.blocks if metadata else 1)
    candidates = df.join(bloom, block == bloom.block, "left")
    return candidates.select(
        *df.columns, _all_bits_set(key).eqNullSafe(True).alias(flag_col)
    )


@dataclass(frozen=True)
class BoundedFilter:
    """A Bloom filter small enough to broadcast, for pre-filtering before an exact, shuffled match."""

    words: DataFrame
    blocks: int

    def possible_members(self, df: DataFrame, key: str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df.join(F.broadcast(self.words), self._admits(key), "left_semi")

    def certain_strangers(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is definitely absent: the complement of ``possible_members``."""
        return df.join(F.broadcast(self.words), self._admits(key), "left_anti")

    def _admits(self, key: str) -> Column:
        return (_block_index(key, self.blocks) == F.col("block")) & _all_bits_set(key)


def build_bounded_filter(df: DataFrame, key: str) -> BoundedFilter:
    """Build a Bloom filter over a column, capped at ``spark.ordermill.bloomFilterBytes``.

    Below two bytes per key the false positive rate rises, but there are never false negatives.
    """
    max_bits = 8 * int(df.sparkSession.conf.get(BYTES_SETTING, str(DEFAULT_BYTES)))
    num_blocks = max(1, min(_required_blocks(df.count()), max_bits // _BLOCK_BITS))
    return BoundedFilter(_build_blocks(df, key, num_blocks), num_blocks)
