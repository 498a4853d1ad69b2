"""Strict JSON parsing: validate that lines are objects and read values by their JSON type."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from ordermill.functions.numbers import fits_int

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Sentinel key, randomly generated so that input lines cannot spoof it.
_ENVELOPE_TOKEN = secrets.token_hex(6)

# Captures the text from the previous match up to the next number outside a string, and that number.
_NEXT_NUMBER = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)"""
# Matches the start of a value whose numbers the parser re-serialized when reading it as a string.
_REFORMATTED_VALUE = r"""(?m)^(?:-?[0-9]++\.|-?0$|[\[{"])"""
# Matches a number in non-canonical form: an exponent, a redundant zero, a signed zero, or more
# digits than a double is guaranteed to preserve.
_NON_CANONICAL_NUMBER = (
    r"(?:-0|-?(?:[0-9.]{16}|[0-9]++(?:\.[0-9]++)?[eE]|[0-9]++\.[0-9]{2,}+(?<=0)))"
)

# The only string formats that can be coerced to a number.
_INTEGER_TEXT = r"\A-?[0-9]+\z"
_NUMBER_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The variant types accepted for each declared type. The first matching entry applies.
_COMPATIBLE_VARIANT_TYPES = (
    (IntegralType, "^BIGINT"),
    (NumericType, "^(BIGINT|DECIMAL|DOUBLE)"),
    (BooleanType, "^BOOLEAN"),
    ((StructType, MapType), "^OBJECT"),
    (ArrayType, "^ARRAY"),
    (DataType, "^STRING"),
)


def parse_with_envelope(line: Column, schema: StructType | MapType) -> Column:
    """Wrap a line in a JSON envelope and parse it. Use ``unwrap_envelope`` to extract the value.

    ``from_json`` stops after the first value, so it would accept two concatenated records and
    silently drop the second. The envelope requires a sentinel key directly after the value.
    """
    envelope = (
        StructType()
        .add("entries", MapType(StringType(), schema))
        .add("error", StringType())
    )
    text = F.concat(
        F.lit('{"entries":{"line":'), line, F.lit(f',"{_ENVELOPE_TOKEN}":null}}}}')
    )
    return F.from_json(text, envelope, _STRICT_JSON_OPTIONS)


def unwrap_envelope(parsed: Column) -> Column:
    """Return the value, or null unless the line was exactly one JSON object matching the schema."""
    is_valid = (F.get(F.map_keys(parsed["entries"]), 1) == _ENVELOPE_TOKEN) & parsed[
        "error"
    ].isNull()
    return F.when(is_valid, F.get(F.map_values(parsed["entries"]), 0))


def may_have_reformatted_numbers(line: Column, *string_fields: Column) -> Column:
    """Check whether parsing may have reformatted a number in any of the line's string fields.

    A number that is in canonical form in both the source line and the parsed field is unchanged.
    """
    values = F.concat_ws("\n", *string_fields)
    is_suspect = values.rlike(rf'(?m)^(?:[\[{{"]|{_NON_CANONICAL_NUMBER})')
    return values.rlike(_REFORMATTED_VALUE) & (
        is_suspect | line.rlike(rf":\s*+{_NON_CANONICAL_NUMBER}")
    )


def shield_numbers(line: Column) -> Column:
    """Wrap each number in a JSON line in a tagged string so the parser does not reformat it."""
    return F.regexp_replace(line, _NEXT_NUMBER, f'$1"<{_ENVELOPE_TOKEN}$2>"')


def restore_number_literals(text: Column) -> Column:
    """Restore the original number literals in a string field parsed after ``shield_numbers``."""
    return F.regexp_replace(text, f'"?<{_ENVELOPE_TOKEN}([^>]*)>"?', "$1")


def is_present(value: Column) -> Column:
    """Check that a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def read_strictly(value: Column, declared: DataType) -> Column:
    """Cast a variant to the declared type, or return null if its JSON type is incompatible."""
    type_pattern = next(
        regex
        for types, regex in _COMPATIBLE_VARIANT_TYPES
        if isinstance(declared, types)
    )
    return F.when(
        F.schema_of_variant(value).rlike(type_pattern), value.try_cast(declared)
    )


def read_with_coercion(value: Column, declared: DataType) -> Column:
    """Like ``read_strictly``, but can coerce any value to a string and numeric text to a number."""
    if isinstance(declared, StringType):
        return value.cast(declared)
    if not isinstance(declared, NumericType):
        return read_strictly(value, declared)
    text = read_strictly(value, StringType())
    is_numeric = text.rlike(
        _INTEGER_TEXT if isinstance(declared, IntegralType) else _NUMBER_TEXT
    )
    return F.coalesce(
        read_strictly(value, declared), F.when(is_numeric, text.try_cast(declared))
    )


def read_loosely(value: Column, declared: DataType) -> Column:
    """Like ``read_with_coercion``, but reads a declared int as a double to preserve fractions."""
    if not isinstance(declared, IntegerType):
        return read_with_coercion(value, declared)
    number = read_with_coercion(value, DoubleType())
    return F.when(fits_int(number), number)


def json_type(value: Column, text: Column) -> Column:
    """Return a variant's JSON type: null, boolean, string, array, object, integer or decimal.

    A variant does not record whether a whole number had a decimal point, so ``text`` is checked.
    """
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(text.rlike(_INTEGER_TEXT), "integer")
        .otherwise("decimal")
    )
