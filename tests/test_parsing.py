"""Tests for JSON Lines parsing. All malformed lines and type mismatches are synthetic."""

import json

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from ordermill.functions.json_values import read_loosely
from ordermill.operators.conform import (
    MissingFieldsError,
    conform_to_schema,
    count_validation_statuses,
)
from ordermill.operators.flatten import flatten_all
from ordermill.operators.parsing import (
    explode_fields,
    infer_schema,
    parse_records,
    source_name,
)
from ordermill.quality.feeds import validate_feed
from ordermill.queries import sql_steps
from ordermill.queries.bronze_steps import flatten_nested_json, validate_schema
from ordermill.schemas import (
    DOUBLE,
    INT,
    LINE_ARCHIVE,
    RAW_ORDERS,
    STRING,
    build_schema,
)
from ordermill.sources.frames import create_local_df
from tests.builders import create_df
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows

FEED_SCHEMA = build_schema(id=STRING, units=INT, price=DOUBLE)


def create_line_archive_df(spark, *lines):
    rows = [
        ("load_date=2026-03-01/a.json", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_local_df(spark, rows, LINE_ARCHIVE)


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(x)}" for key, x in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return str(value) if isinstance(value, RawJsonNumber) else json.dumps(value)


def parse_in_python(line):
    """Return the expected (id, units, price, corrupt_record) using Python's JSON parser."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return None, None, None, line
    record_id = json.loads(
        line, parse_int=RawJsonNumber, parse_float=RawJsonNumber
    ).get("id")
    record_id = (
        record_id if record_id is None or type(record_id) is str else compact(record_id)
    )
    units = record.get("units")
    price = record.get("price")
    valid_units = units if type(units) is int and -(2**31) <= units < 2**31 else None
    valid_price = float(price) if type(price) in (int, float) else None
    is_corrupt = (units is not None and valid_units is None) or (
        price is not None and valid_price is None
    )
    return record_id, valid_units, valid_price, line if is_corrupt else None


def assert_parsed_like_python(spark, lines):
    parsed_df = parse_records(create_line_archive_df(spark, *lines), FEED_SCHEMA)
    actual_rows = sorted(
        collect_rows(parsed_df, "line_no", *FEED_SCHEMA.names, "corrupt_record")
    )
    non_blank_lines = [line for line in lines if line.strip(" \t\r")]
    for line, (_, record_id, *other_values) in zip(
        non_blank_lines, actual_rows, strict=True
    ):
        expected = parse_in_python(line)
        if record_id != expected[0]:
            # Nested strings may be escaped differently, but numeric literals must match exactly.
            record_id = compact(
                json.loads(
                    record_id, parse_int=RawJsonNumber, parse_float=RawJsonNumber
                )
            )
        assert (record_id, *other_values) == expected, line


def test_preserves_numeric_literals_in_string_fields(spark):
    values = r"""100001562.0 1.50 1e2 1E+2 1e999 -0 -0.0 20000024566000000001.0 true [1.50,"2.50"]
        {"a\"-1":1e2,"b":[0.10,null]}""".split()
    template = r'{"x":"\\","id":0.5,"id": %s ,"units":%s}'
    lines = [template % (value, units) for value in values for units in (1, 0.5)]
    parsed_df = parse_records(
        create_line_archive_df(spark, *lines, '{"id":"1.50"}', '{"id":"[x"}'),
        FEED_SCHEMA,
    )
    assert_same_rows(parsed_df.select("id"), list(zip([*values * 2, "1.50", "[x"])))


def test_tolerates_duplicate_nested_keys_in_new_session(spark):
    lines_df = create_line_archive_df(
        spark.newSession(), '{"id":"kept","units":{"n":1,"n":2},"more":{"a":1,"a":2}}'
    )
    assert collect_rows(parse_records(lines_df, FEED_SCHEMA), "id", "bad_fields") == [
        ("kept", "units")
    ]
    assert infer_schema(lines_df, FEED_SCHEMA, reserved=()).names == [
        *FEED_SCHEMA.names,
        "more",
    ]


def test_edge_case_lines_match_strict_parser(spark):
    lines = r"""
        {"id":"a","units":2,"price":3}
        {"units":"3","price":"12,50","id":"kept"}
        {"units":2.0,"price":true}
        {"units":2147483648,"price":123456789012345678901234567890}
        {"units":-2147483648,"price":1e2}
        {"units":"","price":"NaN"}
        {"price":NaN}
        {"id":12}
        {"id":{"a":[1,null]}}
        {"id":"first","id":"last","units":"bad","units":4}
        {"units":4,"units":"bad"}
        {"units":4,"units":null}
        {"id":"kept","units":{"n":1,"n":2}}
        {"ID":"other case","extra":{"units":"nested"}}
        {"id":"café \"x\" \\ 📦"}
        {"id":"a"} {"id":"b"}
        {"id":"a"},{"id":"b"}
        {"id":"a"}trailing
        {"id":"a"}],"closed":true}
        {"id":"a"}],"other":[1
        {"id":"a",}
        {'id':'a'}
        {"id":"cut
        [{"id":"a"}]
        []
        null
        "text"
        {}
    """
    assert_parsed_like_python(spark, [*lines.splitlines(), "\t", '{"id":"windows"}\r'])


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.text(max_size=4)
    | st.sampled_from([2.5, 3.0]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("units"), children),
    max_leaves=3,
)
_JSON_RECORDS = st.dictionaries(
    st.sampled_from([*FEED_SCHEMA.names, "extra"]), _JSON_VALUES
).map(json.dumps)
_TRUNCATED_RECORDS = st.builds(
    lambda line, num_chars: line[:-num_chars], _JSON_RECORDS, st.integers(1, 9)
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        _JSON_RECORDS | _TRUNCATED_RECORDS | _JSON_VALUES.map(json.dumps),
        min_size=40,
        max_size=60,
    )
)
def test_random_lines_match_strict_parser(spark, lines):
    assert_parsed_like_python(spark, lines)


def test_lenient_parsing_accepts_decimals_and_plain_numeric_strings(spark):
    expected = {"2.5": 2.5, '"3"': 3.0, '"-0.5"': -0.5, "7": 7.0}
    expected |= dict.fromkeys(['" 3"', '"1e2"', '"3."', "true", "2147483648"])
    lines_df = create_line_archive_df(
        spark, *(f'{{"units":{value}}}' for value in expected)
    )
    parsed_df = parse_records(lines_df, FEED_SCHEMA, read_loosely)
    assert_same_rows(
        parsed_df.select("line_no", "units"),
        list(enumerate(expected.values(), start=1)),
    )


def test_explode_fields_reports_json_type_of_last_value(spark):
    large_integer = "1" + "0" * 50
    line = (
        '{"a":"x","a":%s,"b":1.0,"c":1e2,"d":"1","e":null,"f":[],"g":{},"h":true}'
        % large_integer
    )
    fields_df = explode_fields(create_line_archive_df(spark, line, "[1]", "{"))
    expected_types = [
        "integer",
        "decimal",
        "decimal",
        "string",
        "null",
        "array",
        "object",
        "boolean",
    ]
    assert_same_rows(
        fields_df.select("field_name", "json_type"),
        list(zip("abcdefgh", expected_types)),
    )


def test_single_outlier_widens_inferred_type(spark):
    typical_line = '{"whole":1,"number":1,"huge":1,"mixed":1,"void":null,"list":[1],"nest":{"a":1}}'
    outlier_line = (
        '{"number":2.0,"huge":9223372036854775808,"mixed":true,"nest":{"b c":"x"}}'
    )
    schema = infer_schema(
        create_line_archive_df(spark, *[typical_line] * 20, outlier_line, "{"),
        StructType(),
        reserved=(),
    )
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        "whole": "bigint",
        "number": "double",
        "huge": "double",
        "mixed": "string",
        "void": "string",
        "list": "array<bigint>",
        "nest": "struct<a:bigint,b c:string>",
    }


def test_schema_inference_renames_colliding_columns(spark):
    lines_df = create_line_archive_df(spark, '{"ID":1,"id":2,"load_date":3}')
    schema = infer_schema(lines_df, StructType(), reserved=["load_date"])
    assert schema.names == ["ID", "id_", "load_date_"]
    assert [source_name(field) for field in schema] == ["ID", "id", "load_date"]
    assert collect_rows(parse_records(lines_df, schema), *schema.names) == [(1, 2, 3)]


def test_validate_feed_writes_cast_values_with_failures_as_null(spark, tmp_path):
    lines_df = create_line_archive_df(
        spark, '{"id":7,"units":"3","price":null}', '{"id":"","units":2.5}', "{"
    )
    report_df = validate_feed(lines_df, FEED_SCHEMA, str(tmp_path / "feed"))
    assert sorted(collect_rows(report_df)) == [
        ("id", "string", 0, 1, 1, 0),
        ("price", "double", 2, 0, 0, 0),
        ("units", "int", 0, 0, 1, 1),
    ]
    output_df = spark.read.parquet(str(tmp_path / "feed")).select(*FEED_SCHEMA.names)
    assert output_df.schema == FEED_SCHEMA
    assert_same_rows(output_df, [("7", 3, None), ("", None, None)])


def test_validate_feed_raises_on_missing_field_before_writing(spark, tmp_path):
    lines_df = create_line_archive_df(spark, '{"id":"a","units":null}', '{"Price":1}')
    with pytest.raises(MissingFieldsError, match="price") as exc_info:
        validate_feed(lines_df, FEED_SCHEMA, str(tmp_path / "feed"))
    assert exc_info.value.names == ["price"]
    assert not (tmp_path / "feed").exists()


def test_conform_to_schema_casts_typed_columns(spark):
    df = create_df(
        spark,
        "id int, units string, price double",
        [(1, "2", None), (None, "few", 1.5)],
    )
    assert_same_rows(
        conform_to_schema(df, FEED_SCHEMA).drop("verdicts"),
        [("1", 2, None), (None, None, 1.5)],
    )
    counts_df = count_validation_statuses(
        conform_to_schema(df, FEED_SCHEMA), FEED_SCHEMA
    ).drop("expected_type")
    assert_same_rows(
        counts_df, [("id", 1, 0, 1, 0), ("units", 0, 0, 1, 1), ("price", 1, 1, 0, 0)]
    )
    with pytest.raises(MissingFieldsError, match="units"):
        conform_to_schema(df.drop("units"), FEED_SCHEMA)


def test_lossy_casts_return_null(spark):
    ddl = "id string, units double, price string"
    df = create_df(spark, ddl, [("a", 2.5, " 1"), ("b", 2.0, "1.5")])
    assert_same_rows(
        conform_to_schema(df, FEED_SCHEMA).drop("verdicts"),
        [("a", None, None), ("b", 2, 1.5)],
    )


def test_schema_validation_flags_dates_rejected_by_silver(spark, awkward_tables):
    report_df = validate_schema(spark, awkward_tables).drop("expected_type")
    counts = {
        name: tuple(status_counts) for name, *status_counts in collect_rows(report_df)
    }
    for name in set(RAW_ORDERS.names) - {"order_date"}:
        sql = f"SELECT count(*) - count({name}), count({name}), 0, 0 FROM bronze_orders"
        assert [counts[name]] == fetch_sql_rows(sql, awkward_tables)
    date_counts_sql = f"""WITH {sql_steps.ORDER_CTES}
        SELECT count(*) - count(order_date), 0, count(order_timestamp),
               count(order_date) - count(order_timestamp) FROM prepared"""
    assert [counts["order_date"]] == fetch_sql_rows(
        date_counts_sql, awkward_tables
    ) and counts["order_date"][-1]


def test_flatten_all_explodes_nested_arrays_and_zips_siblings(spark):
    ddl = "tags array<string>, ship struct<stops: array<struct<town: string>>>"
    ddl += ", grid array<array<int>>"
    record = ["a", "b", "c"], {"stops": [{"town": "X"}, None]}, [[1, 2]]
    flat_df = flatten_all(create_df(spark, ddl, [record, ([], None, None)]))
    expected_columns = (
        "tags_no tags ship_stops_no ship_stops_town grid_no grid_no_no grid"
    )
    assert flat_df.columns == expected_columns.split()
    assert_same_rows(
        flat_df,
        [
            (1, "a", 1, "X", 1, 1, 1),
            (1, "a", 1, "X", 1, 2, 2),
            (2, "b", 2, None, None, None, None),
            (3, "c", None, None, None, None, None),
            (None,) * 7,
        ],
    )


def test_flattens_json_objects_to_columns_and_arrays_to_rows(spark, tmp_path):
    nested_json = '{"order_id":"O1","ship":{"to":{"town":"X"}},"items":[{"sku":"P1"},{"sku":"P2"}]}'
    lines_df = create_line_archive_df(
        spark, nested_json, '{"order_id":"O2","items":[]}', "{"
    )
    lines_df.write.parquet(str(tmp_path / "raw_order_lines.parquet"))
    flat_df = flatten_nested_json(spark, str(tmp_path))
    assert_same_rows(
        flat_df.select("order_id", "ship_to_town", "items_no", "items_sku"),
        [
            ("O1", "X", 1, "P1"),
            ("O1", "X", 2, "P2"),
            ("O2", None, None, None),
            (None,) * 4,
        ],
    )
