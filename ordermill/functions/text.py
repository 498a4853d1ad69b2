"""Text cleaning. Only U+0020 counts as a space in a field; tabs and no-break spaces are data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_filled(name: str) -> Column:
    """Check that a column is not null, empty or all spaces. The result is never null."""
    return F.col(name).isNotNull() & (F.trim(name) != "")


def has_content(name: str) -> Column:
    """Check whether a raw line contains anything other than ASCII whitespace (including tabs)."""
    return F.col(name).rlike(r"\S")


def blank_to_null(name: str) -> Column:
    """Replace empty or all-space strings with null. Other values are not trimmed."""
    return F.when(is_filled(name), F.col(name))


def trim_and_lower(name: str) -> Column:
    """Trim and lowercase a column to normalize it for comparison."""
    return F.lower(F.trim(name))


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a path, treating plus signs as literals."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
