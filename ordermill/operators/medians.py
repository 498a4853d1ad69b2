"""Exact medians computed without collecting a group's values in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import windows
from ordermill.operators.skew import detect_hot_keys
from ordermill.sources.workspace import materialize


def compute_exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the row count (``rows``) and the ``median`` of a non-null column for each key.

    Builds a histogram of the values first. The median is the value whose rank range covers the
    middle of the group, or the mean of the two values on either side of it.
    """
    histogram = materialize(df.groupBy(key, value_col).count(), "histogram")
    count = F.col("count")
    cumulative = windows.apply_group_windows(
        histogram,
        detect_hot_keys(histogram, key),
        [value_col],
        through=windows.running_sum(count),
        rows=windows.group_sum(count),
    )
    is_middle = F.col("rows").between(
        2 * (F.col("through") - count), 2 * F.col("through")
    )
    return (
        cumulative.where(is_middle)
        .groupBy(key, "rows")
        .agg(F.avg(value_col).alias("median"))
    )
