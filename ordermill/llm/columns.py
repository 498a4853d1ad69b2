"""Built-in column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import quoted

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 256


def text_or_empty(name: str = "text") -> Column:
    """The text, with null as the empty text and U+FFFD for bytes that are no UTF-8."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and a non-null ``text``, so that no other column can get in the way."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def as_row_struct(names: Iterable[str]) -> Column:
    """The columns as the struct ``row``, in which their names clash with no working column."""
    return F.struct(*(F.col(quoted(name)) for name in names)).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even if an array function's lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of a non-empty array of integers.

    Appending to an array copies it, so the sums are taken in blocks, each from its own base.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, base: Column) -> Column:
        return F.aggregate(
            items,
            F.array(base),
            lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x),
        )

    def in_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def totals(blocks: Column) -> Column:
        def from_bases(bases: Column) -> Column:
            scans = F.transform(blocks, lambda block, i: scan(block, bases[i]))
            return F.transform(scans, lambda sums: F.slice(sums, 2, _SCAN_BLOCK))

        sums = F.transform(
            blocks, lambda each: F.aggregate(each, zero, lambda a, b: a + b)
        )
        return F.flatten(let(scan(sums, zero), from_bases))

    return let(let(numbers, in_blocks), totals)
