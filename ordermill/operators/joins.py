"""Union and join helpers. The joins handle large dimensions and skewed keys."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.skew import key_window


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension that has at most one row per key.

    No broadcast hint is used, so Spark broadcasts the dimension only if it is under the session's
    threshold. Otherwise both sides are shuffled and adaptive query execution splits skewed
    partitions, but only if both shuffles sit directly below the join. A dimension just grouped by
    the key would skip its shuffle; adding the key hash to the join forces one and sorts faster.
    """
    key_hash = F.xxhash64(*keys)
    joined = facts.withColumn("_key_hash", key_hash).join(
        dimension.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    dimension_cols = [
        name for name in joined.columns if name not in (*facts.columns, "_key_hash")
    ]
    return joined.select(*facts.columns, *dimension_cols)


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str, into: str
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's ``time_col``.

    ``versions`` has one row per key and time; null times sort first. Its other columns are added
    as the struct ``into``, which is null if there is no match. Times should be coarse, such as
    days: each key's distinct times are resolved in one window pass and then equi-joined to the
    facts, which avoids comparing every fact with every version.
    """
    payload = F.struct(
        *(name for name in versions.columns if name not in (key, time_col))
    )
    fact_times = facts.select(key, time_col).distinct()
    timeline = union_by_name(
        versions.select(key, time_col, payload.alias(into)), fact_times
    )
    window = (
        key_window(key)
        .orderBy(time_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    version_lookup = (
        timeline.withColumn("_asked", F.col(into).isNull())
        .withColumn(into, F.last(into, ignorenulls=True).over(window))
        .where("_asked")
        .drop("_asked")
    )
    return join_dimension(facts, version_lookup, key, time_col)
