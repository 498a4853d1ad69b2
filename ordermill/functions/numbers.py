"""Expressions for monetary amounts and counts. They behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount half up to two decimal places. NaN and infinities are unchanged."""
    return F.round(amount, 2)


def to_cents(amount: Column) -> Column:
    """Convert a rounded amount to whole cents, so that sums are exact and order-independent."""
    return F.rint(amount * 100)


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def fits_int(number: Column) -> Column:
    """Check whether a number is within the signed 32-bit integer range."""
    return number.between(INT_MIN, INT_MAX)


def narrow_to_int(total: Column, label: str) -> Column:
    """Cast to a 32-bit integer, failing the job on overflow instead of wrapping around."""
    error_message = F.concat(
        F.lit(f"{label} does not fit in 32 bits: "), total.cast("string")
    )
    return (
        F.when(~fits_int(total), F.raise_error(error_message))
        .otherwise(total)
        .cast("int")
    )
