"""Bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def sample_by_hash(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows`` rows, in a hash order independent of partitioning.

    The input is first filtered to about twice ``max_rows`` to keep the sort task small.
    """
    hash_fraction = F.pmod(F.xxhash64(*df.columns), _HASH_RANGE) / _HASH_RANGE
    return (
        df.where(hash_fraction * total_rows < 2 * max_rows)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )
