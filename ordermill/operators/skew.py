"""Detect and handle hot keys, which have too many rows for a single task.

Spark splits skewed join partitions and partially aggregates groups, but it sends all rows of a
window partition to one task. Operators that need a window therefore detect hot keys first and
process them separately. Both paths are exact, so a misclassified key only affects performance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.ordermill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 50

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GroupingSpec:
    """Grouping columns and the 64-bit hashes of their hot keys."""

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()

    def route(
        self, df: DataFrame, default_fn: Transform, hot_fn: Transform
    ) -> DataFrame:
        """Apply ``hot_fn`` to rows with hot keys and ``default_fn`` to all other rows."""
        if not self.hot:
            return default_fn(df)
        is_hot = F.xxhash64(*self.keys).isin(*self.hot)
        return default_fn(df.where(~is_hot)).unionByName(hot_fn(df.where(is_hot)))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a hot key's rows across."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to balance tasks under hash partitioning."""
    return 8 * get_task_count(spark)


def detect_hot_keys(df: DataFrame, *keys: str) -> GroupingSpec:
    """Estimate which keys are hot from a sample of the key columns.

    A hot key has at least ``spark.ordermill.hotKeyRows`` rows and at least half the average row
    count per task, so there are never more than two hot keys per task.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    min_sampled = min(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
    max_keys = 2 * get_task_count(spark)
    frequent_keys = (
        df.select(*keys)
        .sample(min_sampled / min_rows, seed=0)
        .rollup(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .where(F.col("count") >= min_sampled)
        .orderBy(F.desc("count"))
    )
    counts = dict(frequent_keys.take(max_keys + 1))
    total = counts.pop(None, 0)
    return GroupingSpec(
        keys, tuple(key for key, count in counts.items() if count * max_keys >= total)
    )


def salt(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)`` that spreads a group, even one of identical rows.

    The salt depends on the row's values and input partition, never on row order, so a retried
    task assigns every row to the same bucket.
    """
    return F.pmod(
        F.hash(*columns).cast("long") + F.spark_partition_id(), F.lit(num_buckets)
    )


def hash_prefixed_keys(*keys: str) -> list[str | Column]:
    """Prefix the keys with their hash to speed up sort-based aggregations and windows.

    Spark compares the first eight bytes of a sort key without reading the row. Ids with a long
    common prefix defeat that optimization; their hashes do not.
    """
    return [F.xxhash64(*keys), *keys]


def key_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by the hash-prefixed keys."""
    return Window.partitionBy(*hash_prefixed_keys(*keys))
