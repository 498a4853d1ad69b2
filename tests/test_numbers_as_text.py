"""Tests that JSON numbers keep their formatting in string columns and plain ones are parsed once."""

import itertools
import random
from unittest.mock import patch

from pyspark.sql import functions as F

from ordermill.operators import parsing
from ordermill.schemas import STRING, build_schema
from tests.builders import create_df
from tests.comparison import collect_rows


def assert_number_text_preserved(spark, literals):
    rows = [
        (literal, f'{{"price":{padding}{literal}}}')
        for literal in literals
        for padding in ("", " \t")
    ]
    lines_df = create_df(spark, "written string, line_text string", rows)
    parsed_rows = collect_rows(
        parsing.parse_records(lines_df, build_schema(price=STRING)), "written", "price"
    )
    assert len(parsed_rows) == len(rows)
    assert [row for row in parsed_rows if row[0] != row[1]] == []


def test_plain_decimals_are_parsed_only_once(spark):
    with patch.object(
        parsing, "shield_numbers", lambda line: F.raise_error(line).cast(STRING)
    ):
        assert_number_text_preserved(
            spark, ["14.39", "10.0", "0.5", "-3.25", "1299.99", "0"]
        )


def test_preserves_numeric_literal_formatting(spark):
    integer_parts = ["0", "1", "20", "9999999", "10000000", "123456789012345678901"]
    fractional_parts = [
        "",
        ".0",
        ".00",
        ".5",
        ".50",
        ".001",
        ".002",
        ".0001",
        ".10000000000000001",
    ]
    parts = itertools.product(
        ["", "-"], integer_parts, fractional_parts, ["", "e2", "E-2", "e999", "e-999"]
    )
    rng = random.Random(0)
    random_literals = (
        f"{10 ** rng.uniform(-4, 9):.{rng.randint(1, 17)}f}" for _ in range(20_000)
    )
    assert_number_text_preserved(
        spark, [*map("".join, parts), *random_literals, "[1.50,2e0]", '{"a":[0.10]}']
    )
