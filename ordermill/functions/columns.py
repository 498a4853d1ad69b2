"""Column helpers for identifier quoting, null-safe matching and preventing expression inlining."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_safe_isin(column: Column | str, values: Collection) -> Column:
    """Like ``isin``, but ``None`` matches null and the result is never null."""
    column = F.col(column) if isinstance(column, str) else column
    is_match = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_match if None in values else column.isNotNull() & is_match
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that Spark does not inline it into downstream filters.

    The condition is always true. It only makes the optimiser treat the value as nondeterministic.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
