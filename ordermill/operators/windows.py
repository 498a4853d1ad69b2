"""Window functions over groups of any size.

A group that is too large for one task is range-partitioned into blocks by its sort order. Each
block is evaluated in its own window, and one summary row per block carries the state that the
function needs across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.operators.dedup import SortOrder
from ordermill.operators.skew import GroupingSpec, key_window
from ordermill.sources.workspace import materialize

WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class AnalyticFunction:
    """A window function and the steps that combine its results across blocks."""

    value: Column
    within: WindowFunction
    summarize: Callable[[Column], Column]
    carry: WindowFunction
    combine: Callable[[Column, Column], Column]


def _sum_between(start: int, end: int) -> WindowFunction:
    return lambda value, window: F.sum(value).over(window.rowsBetween(start, end))


def _lead_by(offset: int) -> WindowFunction:
    return lambda value, window: F.lead(value, offset).over(window)


def _first_over(value: Column, window: WindowSpec) -> Column:
    return F.first(value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _first_in_block(value: Column) -> Column:
    return F.min_by(value, "_position")


def _last_in_block(value: Column) -> Column:
    return F.max_by(value, "_position")


def running_sum(value: Column) -> AnalyticFunction:
    """Sum a non-null value from the group's first row through the current row."""
    return AnalyticFunction(
        value,
        _sum_between(Window.unboundedPreceding, 0),
        F.sum,
        _sum_between(Window.unboundedPreceding, -1),
        lambda local, carried: local + F.zeroifnull(carried),
    )


def row_number() -> AnalyticFunction:
    """Assign each row a 1-based, 64-bit row number within its group."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> AnalyticFunction:
    """Sum a value over the whole group."""
    unbounded_sum = _sum_between(Window.unboundedPreceding, Window.unboundedFollowing)
    return AnalyticFunction(
        value, unbounded_sum, F.sum, unbounded_sum, lambda local, carried: carried
    )


def first_row(*columns: str) -> AnalyticFunction:
    """Get the given columns of the group's first row as a struct."""
    return AnalyticFunction(
        F.struct(*columns),
        _first_over,
        _first_in_block,
        _first_over,
        lambda local, carried: carried,
    )


def previous_row(*columns: str) -> AnalyticFunction:
    """Get the given columns of the previous row as a struct, or null for the first row."""
    return AnalyticFunction(
        F.struct(*columns), _lead_by(-1), _last_in_block, _lead_by(-1), F.coalesce
    )


def next_row(*columns: str) -> AnalyticFunction:
    """Get the given columns of the next row as a struct, or null for the last row."""
    return AnalyticFunction(
        F.struct(*columns), _lead_by(1), _first_in_block, _lead_by(1), F.coalesce
    )


def apply_group_windows(
    rows: DataFrame,
    grouping: GroupingSpec,
    order: SortOrder,
    /,
    **outputs: AnalyticFunction,
) -> DataFrame:
    """Add one column per output, using block windows for hot keys and a plain window otherwise."""
    window = key_window(*grouping.keys).orderBy(*order)
    columns = {name: func.within(func.value, window) for name, func in outputs.items()}
    return grouping.route(
        rows,
        lambda regular_rows: regular_rows.withColumns(columns),
        lambda hot_rows: _apply_block_windows(hot_rows, grouping.keys, order, outputs),
    )


def apply_global_windows(
    rows: DataFrame, order: SortOrder, /, **outputs: AnalyticFunction
) -> DataFrame:
    """Apply window functions over the whole table without moving it to a single partition."""
    return _apply_block_windows(rows, (), order, outputs)


def apply_large_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    /,
    **outputs: AnalyticFunction,
) -> DataFrame:
    """Like ``apply_group_windows``, but assume groups are large and skip hot key detection."""
    return _apply_block_windows(rows, keys, order, outputs)


def _split_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    # The input partition id is the last range key, so long runs of identical rows are split too.
    # Range boundaries are sampled, so materialize the result to give both readers the same blocks.
    partitioned = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
    )
    block = F.struct(
        F.struct(F.lit(0).alias("_all"), *keys).alias("group"),
        F.spark_partition_id().alias("no"),
    )
    position = F.monotonically_increasing_id()
    indexed = partitioned.select(
        *rows.columns, block.alias("_block"), position.alias("_position")
    )
    return materialize(indexed, "blocks")


def _apply_block_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    outputs: dict[str, AnalyticFunction],
) -> DataFrame:
    blocks = _split_into_blocks(rows, keys, order)
    summaries = blocks.groupBy("_block").agg(
        *(func.summarize(func.value).alias(name) for name, func in outputs.items())
    )
    cross_block_window = Window.partitionBy("_block.group").orderBy("_block.no")
    carried = summaries.withColumns(
        {
            name: func.carry(F.col(name), cross_block_window)
            for name, func in outputs.items()
        }
    )
    block_window = Window.partitionBy("_block").orderBy("_position")
    results = [
        func.combine(func.within(func.value, block_window), F.col(name)).alias(name)
        for name, func in outputs.items()
    ]
    return blocks.join(carried, "_block").select(*rows.columns, *results)
