"""Reproducible random samples of a fixed size per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import top_k_per_key

_HASH_BITS = 53


def sample_per_group(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per key uniformly, without replacement.

    Adds ``sample_no`` and the exact group size ``group_rows``. The sample depends only on the row
    values and the seed, not on storage layout or partitioning.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected.
    Duplicate rows share a hash, so they are counted instead and their earliest arrivals generated
    in order: with ``m`` copies left, the interarrival time is exponential with rate ``m``.
    """
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)))
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))

    def draw_interarrival(copy_index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("_hash", copy_index), 64 - _HASH_BITS)
        return -F.log((bits + 1) / 2**_HASH_BITS) / (F.col("_copies") - copy_index)

    copy_indices = F.sequence(F.lit(0), "_rung")
    arrival_time = F.aggregate(
        copy_indices, F.lit(0.0), lambda acc, i: acc + draw_interarrival(i)
    )
    candidates = row_counts.select(
        "*",
        row_hash.alias("_hash"),
        F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1)).alias(
            "_rung"
        ),
    ).withColumn("_rings_at", arrival_time)
    sampled = top_k_per_key(
        candidates, [key], ["_rings_at", *df.columns], size, "sample_no"
    )
    totals = row_counts.groupBy(F.col(key).alias("_key")).agg(
        F.sum("_copies").alias("group_rows")
    )
    return sampled.join(totals, F.col(key).eqNullSafe(F.col("_key"))).select(
        *df.columns, "sample_no", "group_rows"
    )
