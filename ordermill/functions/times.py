"""Strict timestamp and date parsing. Results are in UTC regardless of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected formats of order timestamps and load dates in the feeds.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"

_SECONDS_PER_DAY = 86_400


def _matches_format(text: Column, pattern: str) -> Column:
    regex = re.sub("[yMdHms]", r"\\d", re.escape(pattern.replace("'", "")))
    return text.rlike(rf"\A{regex}\z")


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a UTC timestamp that exactly matches an all-numeric ``pattern``; null if invalid."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
    return F.when(_matches_format(text, pattern), parsed)


def parse_order_time(text: Column) -> Column:
    """Like ``parse_time`` with ``ORDER_TIME_FORMAT``, but uses a cast, about twice as fast."""
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(_matches_format(text, ORDER_TIME_FORMAT), parsed)


def parse_day(text: Column) -> Column:
    """Parse a date that exactly matches ``yyyy-MM-dd``; null if invalid."""
    return F.when(_matches_format(text, DAY_FORMAT), text.try_cast("date"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
