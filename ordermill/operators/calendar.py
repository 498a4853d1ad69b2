"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_span(df: DataFrame, date_col: str) -> Column:
    """Return a struct of the ``first`` and ``last`` date as a scalar subquery."""
    return df.select(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()


def fill_calendar(daily: DataFrame, date_col: str, *keys: str) -> DataFrame:
    """Zero-fill each key's missing dates across the table's full date range.

    ``daily`` must have one row per key and date, and all other columns must be numeric.
    """
    measures = [name for name in daily.columns if name not in (date_col, *keys)]
    series = (
        daily.select(*keys).distinct().withColumn("_span", date_span(daily, date_col))
    )
    date_spine = series.select(
        *keys, F.explode(F.sequence("_span.first", "_span.last")).alias(date_col)
    )
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )
