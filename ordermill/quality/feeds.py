"""Raw feed audits for reporting data issues to the upstream provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ordermill.functions.columns import quoted
from ordermill.functions.text import has_content
from ordermill.operators.conform import (
    MissingFieldsError,
    conform_to_schema,
    count_validation_statuses,
)
from ordermill.operators.flatten import extract_leaf_values
from ordermill.operators.joins import join_dimension, union_by_name
from ordermill.operators.parsing import (
    explode_fields,
    parse_records,
    parse_variants,
    source_name,
)
from ordermill.plans.lineage import path_load_date
from ordermill.schemas import LONG, STRING, build_schema
from ordermill.sources.table import Table


def faulty_lines(archive: DataFrame, schema: StructType) -> DataFrame:
    """Return lines that are not JSON objects or have a type mismatch in a numeric field.

    Each line is reported with its file path and line number.
    """
    classified = parse_records(archive, schema).select(
        "file_path",
        "line_no",
        F.when(F.col("bad_fields").isNull(), "MALFORMED")
        .otherwise("WRONG_TYPE")
        .alias("problem"),
        "bad_fields",
        F.col("corrupt_record").alias("line_text"),
    )
    return classified.dropna(subset="line_text")


def validate_feed(lines: DataFrame, schema: StructType, target_path: str) -> DataFrame:
    """Conform a feed to its declared schema, write it, and return validation status counts.

    Raises ``MissingFieldsError`` before writing if the feed is non-empty and a declared field is
    missing from every record.
    """
    with_load_date = lines.withColumn("load_date", path_load_date())
    records = parse_variants(with_load_date, schema).select(*schema.names, "load_date")
    if missing_fields := _find_missing_fields(records, schema.names):
        raise MissingFieldsError(missing_fields, "The feed")
    conformed = conform_to_schema(records, schema)
    target = Table(lines.sparkSession, target_path, conformed.schema)
    target.replace(conformed)
    return count_validation_statuses(target.read(), schema)


def _find_missing_fields(records: DataFrame, field_names: list[str]) -> list[str]:
    # Skip the full scan if any record has every field; one is usually among the first few lines.
    if not records.dropna(subset=field_names).isEmpty():
        return []
    total_rows, *non_null_counts = records.agg(
        F.count("*"), *map(F.count, field_names)
    ).first()
    return [
        name
        for name, count in zip(field_names, non_null_counts)
        if total_rows and not count
    ]


def schema_drift(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count lines by load, field and JSON type, with each field/type pair's first load date."""
    type_counts = (
        explode_fields(lines.select(path_load_date().alias("load_date"), "line_text"))
        .groupBy("load_date", "field_name", "json_type")
        .agg(F.count("*").alias("line_count"))
    )
    field_type_window = Window.partitionBy("field_name", "json_type")
    return type_counts.withColumns(
        {
            "declared": F.col("field_name").isin(schema.names),
            "first_load_date": F.min("load_date").over(field_type_window),
        }
    )


def extract_undeclared_values(bronze: Table) -> DataFrame:
    """Extract every string, number and boolean from a bronze table's undeclared columns.

    ``record_id`` is the row's first declared field. See ``extract_leaf_values`` for the other
    columns.
    """

    def extract_values(df: DataFrame) -> DataFrame:
        undeclared_fields = (
            field for field in df.schema if field.name not in bronze.schema.names
        )
        lineage_columns = "source_file_name", "load_date", "pipeline_run_id"
        record_id = F.col(bronze.schema.names[0]).alias("record_id")
        return df.select(
            record_id,
            F.inline(extract_leaf_values(undeclared_fields)),
            *lineage_columns,
        )

    return union_by_name(*map(extract_values, bronze.generations() or [bronze.read()]))


def describe_fields(df: DataFrame, fields: StructType) -> DataFrame:
    """Return one row per field with its source name, top-level type and non-null count."""
    field_stats = [
        F.struct(
            F.lit(source_name(field)),
            F.lit(field.dataType.simpleString().partition("<")[0]),
            F.count(quoted(field.name)),
        )
        for field in fields
    ]
    report_type = ArrayType(
        build_schema(field_name=STRING, field_type=STRING, filled_rows=LONG)
    )
    return df.agg(F.array(*field_stats).cast(report_type).alias("lines")).select(
        F.inline("lines")
    )


def detect_redeliveries(lines: DataFrame) -> DataFrame:
    """Count each file's lines already seen in earlier files, and report their main source file.

    The ingestion ledger misses files that are redelivered under a new name, with or without edits.
    Lines are compared by SHA-256 digest, and files are ordered by load date, then path.
    """
    file_sort_key = F.struct(path_load_date().alias("load_date"), "file_path").alias(
        "file"
    )
    line_hashes = lines.where(has_content("line_text")).select(
        F.unhex(F.sha2("line_text", 256)).alias("digest"), "file_path"
    )
    shared_hashes = (
        line_hashes.groupBy("digest")
        .agg(
            F.min(file_sort_key)["file_path"].alias("origin"),
            F.max(file_sort_key)["file_path"].alias("last"),
        )
        .where(F.col("origin") != F.col("last"))
    )
    is_duplicate = F.col("origin") != F.col("file_path")
    line_count = F.col("count")
    duplicate_count = F.sum(F.when(is_duplicate, line_count).otherwise(0))
    return (
        join_dimension(line_hashes, shared_hashes, "digest")
        .groupBy("file_path", "origin")
        .count()
        .groupBy("file_path")
        .agg(
            F.sum(line_count).alias("line_count"),
            duplicate_count.alias("repeated_lines"),
            (duplicate_count / F.sum(line_count)).alias("repeated_share"),
            F.min(F.when(is_duplicate, F.struct(-line_count, "origin")))[
                "origin"
            ].alias("main_origin"),
        )
    )
