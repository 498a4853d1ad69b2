import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordermill.functions.columns import null_safe_isin, quoted
from ordermill.functions.numbers import is_finite, narrow_to_int, round_to_cents
from ordermill.functions.text import blank_to_null, trim_and_lower, percent_decode
from ordermill.functions.times import (
    ORDER_TIME_FORMAT,
    parse_day,
    parse_order_time,
    parse_time,
    utc_day,
)
from ordermill.session import scoped_settings
from tests.builders import create_df
from tests.comparison import assert_same_rows


def assert_column_results(spark, input_type, column, expected):
    input_df = create_df(spark, f"v {input_type}", [(value,) for value in expected])
    assert_same_rows(
        input_df.select("v", column.alias("result")), list(expected.items())
    )


def test_blank_to_null_treats_only_spaces_as_blank_and_preserves_padding(spark):
    expected = {
        None: None,
        "": None,
        "   ": None,
        " a ": " a ",
        "\t": "\t",
        "\xa0": "\xa0",
    }
    assert_column_results(spark, "string", blank_to_null("v"), expected)


def test_trim_and_lower_strips_spaces_and_lowercases(spark):
    expected = {
        " PENDING ": "pending",
        "\tA": "\ta",
        "CAFÉ": "café",
        " ": "",
        None: None,
    }
    assert_column_results(spark, "string", trim_and_lower("v"), expected)


def test_percent_decode_preserves_plus_signs_and_malformed_escapes(spark):
    expected = {
        "a%20b+c": "a b+c",
        "%C3%A9": "é",
        "100%": "100%",
        "a+b": "a+b",
        "%2520": "%20",
    }
    assert_column_results(spark, "string", percent_decode(F.col("v")), expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_order_timestamps_are_parsed_strictly_as_utc(spark, zone):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "1899-12-30 00:00:00": datetime(1899, 12, 30),
        "2026-02-29 10:00:00": None,
        "2026-13-01 10:00:00": None,
        "2026-03-01 24:00:00": None,
        "2026-03-01 10:00:60": None,
        "2026-03-01 10:00:00.5": None,
        "2026-03-01 10:00:00\n": None,
        "2026-03-01T10:00:00": None,
        "2026-3-1 10:00:00": None,
        " 2026-03-01 10:00:00": None,
        "２０２６-03-01 10:00:00": None,
        "2026-03-01": None,
        "": None,
        None: None,
    }
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_column_results(spark, "string", parse_order_time(F.col("v")), expected)
        assert_column_results(
            spark, "string", parse_time(F.col("v"), ORDER_TIME_FORMAT), expected
        )


def test_utc_day_ignores_session_time_zone(spark):
    expected = {
        "2026-03-01 00:00:00": date(2026, 3, 1),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert_column_results(
            spark, "string", utc_day(parse_order_time(F.col("v"))), expected
        )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    expected = {
        "2026-03-01": date(2026, 3, 1),
        "2026-02-30": None,
        "2026-3-1": None,
        "2026": None,
    }
    assert_column_results(spark, "string", parse_day(F.col("v")), expected)


def test_cents_are_rounded_half_up(spark):
    expected = {
        1.005: 1.01,
        0.125: 0.13,
        -0.125: -0.13,
        math.nan: math.nan,
        math.inf: math.inf,
    }
    assert_column_results(spark, "double", round_to_cents("v"), expected)


def test_nan_and_infinities_are_not_finite(spark):
    expected = {
        0.0: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
        None: None,
    }
    assert_column_results(spark, "double", is_finite(F.col("v")), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_narrow_to_int_raises_on_overflow(spark, ansi):
    narrowed = narrow_to_int(F.col("v"), "units")
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_results(
            spark, "long", narrowed, {2**31 - 1: 2**31 - 1, None: None}
        )
        with pytest.raises(Exception, match="units does not fit in 32 bits"):
            create_df(spark, "v long", [(2**31,)]).select(narrowed).collect()


def test_null_safe_isin_handles_nulls(spark):
    assert_column_results(
        spark,
        "string",
        null_safe_isin("v", {"a", None}),
        {"a": True, "b": False, None: True},
    )
    assert_column_results(
        spark, "string", null_safe_isin("v", {"a"}), {"a": True, None: False}
    )
    assert_column_results(
        spark, "string", null_safe_isin("v", set()), {"a": False, None: False}
    )


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert spark.range(1).toDF("a.`b` c").select(quoted("a.`b` c")).columns == [
        "a.`b` c"
    ]
