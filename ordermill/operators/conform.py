"""Validate and cast rows against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from ordermill.functions.json_values import (
    is_present,
    read_with_coercion,
    read_strictly,
)
from ordermill.functions.times import parse_order_time, utc_day

VALIDATION_STATUSES = ("missing", "fitting", "castable", "failing")


class MissingFieldsError(ValueError):
    """Raised when the input is missing columns declared in the schema."""

    def __init__(self, names: list[str], source: str = "The input") -> None:
        super().__init__(f"{source} lacks the declared fields: {', '.join(names)}")
        self.names = names


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast typed or variant columns to their declared types; values that fail become null.

    The added ``verdicts`` struct holds each field's validation status: missing, fitting (already
    the right type), castable or failing. Lossy casts fail, as do timestamps that the silver layer
    would reject.
    """
    if missing := [name for name in schema.names if name not in df.columns]:
        raise MissingFieldsError(missing)
    values, statuses = zip(*(_read(df, field) for field in schema))
    return df.withColumns(
        {**dict(zip(schema.names, values)), "verdicts": F.struct(*statuses)}
    )


def count_validation_statuses(conformed: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per declared field, with its value count for each validation status."""

    def count_status(name: str, status: str) -> Column:
        row_count = F.sum(F.when(F.col("verdicts")[name] == status, F.col("count")))
        return F.zeroifnull(row_count).alias(f"{status}_values")

    field_summaries = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.lit(field.dataType.simpleString()).alias("expected_type"),
            *(count_status(field.name, status) for status in VALIDATION_STATUSES),
        )
        for field in schema
    )
    status_counts = conformed.groupBy("verdicts").count()
    return status_counts.agg(F.array(*field_summaries).alias("lines")).select(
        F.inline("lines")
    )


def _read(df: DataFrame, field: StructField) -> tuple[Column, Column]:
    value = F.col(field.name)
    source_type = df.schema[field.name].dataType
    target_type = field.dataType
    if isinstance(source_type, VariantType):
        has_value = is_present(value)
        converted = read_with_coercion(value, target_type)
        type_matches = read_strictly(value, target_type).isNotNull()
    else:
        has_value = value.isNotNull()
        converted = _safe_cast(value, source_type, target_type)
        type_matches = F.lit(source_type == target_type)
    status = (
        F.when(~has_value, "missing")
        .when(type_matches, "fitting")
        .when(converted.isNotNull(), "castable")
        .otherwise("failing")
    )
    return converted, status.alias(field.name)


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast or return null. Strings must match the feed formats and numeric casts must round-trip."""
    if isinstance(source_type, StringType) and isinstance(
        target_type, DateType | TimestampType
    ):
        timestamp = parse_order_time(value)
        return utc_day(timestamp) if isinstance(target_type, DateType) else timestamp
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return read_with_coercion(value.cast(VariantType()), target_type)
    converted = value.try_cast(target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return F.when(converted.try_cast(source_type) == value, converted)
    return converted
