"""Parse JSON lines in the ``line_text`` column into typed records."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ordermill.functions.columns import prevent_inlining
from ordermill.functions.json_values import (
    is_present,
    json_type,
    may_have_reformatted_numbers,
    parse_with_envelope,
    read_strictly,
    shield_numbers,
    unwrap_envelope,
    restore_number_literals,
)
from ordermill.functions.text import has_content
from ordermill.schemas import build_schema

ValueReader = Callable[[Column, DataType], Column]

_SOURCE_NAME = "source_name"
_OWN_COLUMNS = ("_typed", "_untyped", "_verbatim", "bad_fields", "corrupt_record")
_LAST_REPEATED_KEY_COUNTS = "spark.sql.variant.allowDuplicateKeys"

# A feed with more distinct keys than this uses them as data, and has no schema to infer.
MAX_INFERRED_FIELDS = 10_000


def source_name(field: StructField) -> str:
    """Return a column's source JSON key, which differs from its name only after a collision."""
    return field.metadata.get(_SOURCE_NAME, field.name)


def _to_source_type(kind: DataType) -> DataType:
    """Recursively replace a type's field names with their source JSON keys."""
    if isinstance(kind, ArrayType):
        return ArrayType(_to_source_type(kind.elementType))
    if isinstance(kind, StructType):
        return build_schema(
            **{source_name(field): _to_source_type(field.dataType) for field in kind}
        )
    return kind


def _map_field_types(
    schema: StructType, type_fn: Callable[[StructField], DataType]
) -> StructType:
    return StructType(
        [StructField(f.name, type_fn(f), metadata=f.metadata) for f in schema]
    )


def _with_parsed_object(
    rows: DataFrame,
    name: str,
    target_type: StructType | MapType,
    line: Column | None = None,
) -> DataFrame:
    """Add a column with the line parsed as ``target_type``, or null if it does not conform."""
    # Spark reads this setting at execution time, so it must stay set.
    rows.sparkSession.conf.set(_LAST_REPEATED_KEY_COUNTS, "true")
    line = F.col("line_text") if line is None else line
    wrapped = rows.withColumn(
        name, prevent_inlining(parse_with_envelope(line, _to_source_type(target_type)))
    )
    return wrapped.withColumn(name, unwrap_envelope(F.col(name)).cast(target_type))


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def parse_records(
    lines: DataFrame, schema: StructType, read: ValueReader = read_strictly
) -> DataFrame:
    """Parse each non-blank line and add the schema's fields as columns.

    String fields accept any value as JSON text, preserving number literals. Other values of the
    wrong type are passed to ``read``; if it returns null, the field is listed in ``bad_fields``.
    A line that is not a JSON object has null in every field and in ``bad_fields``. Both kinds of
    error copy the line to ``corrupt_record``.

    Valid lines are parsed once, directly into the declared types. A line is reparsed only to
    diagnose an error, or to restore a number that may have been reformatted in a string field.
    """
    typed = F.col("_typed")
    untyped = F.col("_untyped")
    line = F.col("line_text")
    lenient_schema = _map_field_types(
        schema,
        lambda field: field.dataType if _is_string_field(field) else VariantType(),
    )
    parsed = _with_parsed_object(
        lines.where(has_content("line_text")), "_typed", schema
    )
    parsed = _with_parsed_object(
        parsed, "_untyped", lenient_schema, F.when(typed.isNull(), line)
    )
    string_schema = StructType([field for field in schema if _is_string_field(field)])
    string_values = (
        F.coalesce(typed[name], untyped[name]) for name in string_schema.names
    )
    needs_reparse = may_have_reformatted_numbers(line, *string_values)
    parsed = _with_parsed_object(
        parsed, "_verbatim", string_schema, F.when(needs_reparse, shield_numbers(line))
    )

    def get_fallback(field: StructField) -> Column:
        return (
            untyped[field.name]
            if _is_string_field(field)
            else read(untyped[field.name], field.dataType)
        )

    def resolve_value(field: StructField) -> Column:
        verbatim = (
            [restore_number_literals(F.col("_verbatim")[field.name])]
            if _is_string_field(field)
            else []
        )
        return F.coalesce(*verbatim, typed[field.name], get_fallback(field))

    values = [
        resolve_value(field).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    bad_field_names = [
        F.when(
            is_present(untyped[field.name]) & get_fallback(field).isNull(), field.name
        )
        for field in schema
        if not _is_string_field(field)
    ]
    is_object = typed.isNotNull() | untyped.isNotNull()
    bad_fields = F.when(is_object, F.concat_ws(",", *bad_field_names)).alias(
        "bad_fields"
    )
    is_corrupt = ~F.col("bad_fields").eqNullSafe("")
    return parsed.select(*lines.columns, *values, bad_fields).withColumn(
        "corrupt_record", F.when(is_corrupt, F.col("line_text"))
    )


def parse_variants(lines: DataFrame, schema: StructType) -> DataFrame:
    """Keep the lines that are JSON objects and add the schema's fields as untyped variants."""
    parsed = _with_parsed_object(
        lines, "_untyped", _map_field_types(schema, lambda field: VariantType())
    )
    return parsed.where(F.col("_untyped").isNotNull()).select(
        *lines.columns, "_untyped.*"
    )


def explode_fields(lines: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per top-level field.

    Adds ``field_name``, the variant ``value`` and its ``json_type``. For duplicate keys, only the
    last occurrence is kept.
    """
    parsed = _with_parsed_object(lines, "_fields", MapType(StringType(), VariantType()))
    parsed = _with_parsed_object(parsed, "_texts", MapType(StringType(), StringType()))
    names = F.map_keys("_fields")
    later_names = F.slice(names, F.col("_at") + 2, F.size(names))
    return (
        parsed.withColumn("_unique", F.size(F.array_distinct(names)) == F.size(names))
        .select("*", F.posexplode_outer("_fields").alias("_at", "field_name", "value"))
        .where(F.col("_at").isNotNull())
        .where(F.col("_unique") | ~F.array_contains(later_names, F.col("field_name")))
        .withColumn(
            "json_type", json_type(F.col("value"), F.map_values("_texts")[F.col("_at")])
        )
        .select(*lines.columns, "field_name", "value", "json_type")
    )


def infer_schema(
    lines: DataFrame,
    base_schema: StructType,
    reserved: Collection[str],
    open_types: Collection[str] = (),
) -> StructType:
    """Extend ``base_schema`` with any additional top-level fields found in the JSON objects.

    Existing fields listed in ``open_types`` keep their names but have their types inferred too.
    Inference uses all values of a field. Integers mixed with other numbers widen to double;
    mixed-type and all-null fields become strings. Column names are case-insensitive, so a reserved
    or colliding name gets trailing underscores, and ``source_name`` returns the original key.
    """
    field_schemas = (
        explode_fields(lines)
        .groupBy("field_name")
        .agg(F.schema_of_variant_agg("value"))
    )
    descriptions = field_schemas.orderBy("field_name").take(MAX_INFERRED_FIELDS + 1)
    if len(descriptions) > MAX_INFERRED_FIELDS:
        raise ValueError(
            f"The lines hold over {MAX_INFERRED_FIELDS} keys; declare a schema"
        )
    known_keys = {source_name(field) for field in base_schema}
    types = {
        key: _parse_type_description(description) for key, description in descriptions
    }
    new_types = {key: kind for key, kind in types.items() if key not in known_keys}
    overrides = {name: types[name] for name in open_types if name in types}
    base_schema = _map_field_types(
        base_schema, lambda field: overrides.get(field.name, field.dataType)
    )
    reserved_names = (*_OWN_COLUMNS, *lines.columns, *reserved, *base_schema.names)
    return build_schema(base_schema, _assign_column_names(new_types, reserved_names))


def _assign_column_names(
    types: Mapping[str, DataType], reserved_names: Collection[str] = ()
) -> StructType:
    schema = StructType()
    used_names = {"", *(name.lower() for name in reserved_names)}
    for key in sorted(types):
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        schema.add(name, types[key], metadata={_SOURCE_NAME: key})
    return schema


def _parse_type_description(description: str) -> DataType:
    # Variant schemas use OBJECT where DDL uses STRUCT; quoted field names are left unchanged.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match.group(1) or "STRUCT< ", description
    )
    return _to_storable_type(DataType.fromDDL(ddl))


def _to_storable_type(kind: DataType) -> DataType:
    if isinstance(kind, (VariantType, NullType)):
        return StringType()
    if isinstance(kind, DecimalType):
        return DoubleType()
    if isinstance(kind, ArrayType):
        return ArrayType(_to_storable_type(kind.elementType))
    if isinstance(kind, StructType):
        types = {field.name: _to_storable_type(field.dataType) for field in kind}
        # Parquet cannot store a struct without fields.
        return _assign_column_names(types or {"_empty": StringType()})
    return kind
