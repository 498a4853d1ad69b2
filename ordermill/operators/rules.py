"""Ordered data-quality rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTION_REASON_COLUMN = "rejection_reason"


class Rule(NamedTuple):
    """A reason code and its failure condition, given as a Column or a SQL expression.

    A condition that evaluates to null does not count as a failure.
    """

    code: str
    broken_when: Column | str


def _build_conditions(rules: Sequence[Rule]) -> dict[str, Column]:
    conditions = {
        code: F.expr(expr) if isinstance(expr, str) else expr for code, expr in rules
    }
    if not rules or len(conditions) != len(rules):
        raise ValueError("Give at least one rule, and each rule a code of its own")
    return conditions


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the code of the first rule that a row fails, or null."""
    return F.coalesce(
        *(F.when(failed, code) for code, failed in _build_conditions(rules).items())
    )


def classify(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejection_reason``: the code of the first failed rule, or null for a valid row."""
    return df.withColumn(REJECTION_REASON_COLUMN, first_failed_rule(rules))


def filter_valid(classified: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return classified.where(F.col(REJECTION_REASON_COLUMN).isNull())


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the rows that fail at least one rule."""
    return classified.where(F.col(REJECTION_REASON_COLUMN).isNotNull())


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only that rule."""
    conditions = _build_conditions(rules)
    flags = {code: f"_broke_{i}" for i, code in enumerate(conditions)}
    pattern_counts = df.groupBy(
        [conditions[code].alias(flag) for code, flag in flags.items()]
    ).count()
    codes = F.array_compact(
        F.array([F.when(F.col(flag), code) for code, flag in flags.items()])
    )

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def summarize_rule(rule_no: int, code: str) -> Column:
        is_first = F.get("codes", 0) == code
        return F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(code).alias(REJECTION_REASON_COLUMN),
            count_where(F.array_contains("codes", code)).alias("failing_rows"),
            count_where(is_first).alias("rejected_rows"),
            count_where(is_first & (F.size("codes") == 1)).alias("only_rows"),
        )

    summaries = F.array(
        *(summarize_rule(i, code) for i, code in enumerate(conditions, start=1))
    )
    return (
        pattern_counts.withColumn("codes", codes)
        .agg(summaries.alias("lines"))
        .select(F.inline("lines"))
    )
