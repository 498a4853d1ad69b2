"""Bronze table audits: column profiles, file lineage and load gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordermill.functions.times import parse_day


def column_profile(bronze: DataFrame, feed: StructType) -> DataFrame:
    """Compute exact profile statistics for each string field of a feed in a single scan."""
    string_columns = [
        field.name for field in feed if isinstance(field.dataType, StringType)
    ]
    value_counts = (
        bronze.unpivot([], string_columns, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # A placeholder row with a null count keeps each field in the report when the table is empty.
    placeholders = bronze.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)).alias("field_name")
    )
    value, trimmed = F.col("value"), F.trim("value")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("count")).alias("rarity"), value))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_rows_where(F.lit(True)).alias("total_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(trimmed == "").alias("blank_rows"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
        )
    )


def file_lineage(bronze: DataFrame, feed: StructType) -> DataFrame:
    """Summarize ingestions per source file, including the extra rows added by re-ingestion."""
    file_key = ("load_date", "source_file_name")
    is_empty = F.expr(" AND ".join(f"{name} IS NULL" for name in feed.names))
    ingestions = bronze.groupBy(
        *file_key, "ingestion_timestamp", "pipeline_run_id"
    ).agg(F.count("*").alias("rows"), F.count_if(is_empty).alias("empty_rows"))
    first_ingestion = F.min(F.struct("ingestion_timestamp", "pipeline_run_id", "rows"))
    return ingestions.groupBy(*file_key).agg(
        F.sum("rows").alias("bronze_rows"),
        F.sum("empty_rows").alias("empty_rows"),
        F.count("*").alias("ingestions"),
        first_ingestion["pipeline_run_id"].alias("first_run_id"),
        first_ingestion["ingestion_timestamp"].alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
        (F.sum("rows") - first_ingestion["rows"]).alias("surplus_rows"),
    )


def load_calendar(bronze: DataFrame) -> DataFrame:
    """Return one row per day from the first load to the last, with gap lengths for missed days."""
    loads = (
        bronze.groupBy("load_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("source_file_name").alias("files"),
        )
        .select(parse_day(F.col("load_date")).alias("day"), "rows", "files")
        .dropna(subset="day")
    )
    # At most one row per calendar day, so the window stays small regardless of table size.
    next_load_day = F.lead("day").over(
        Window.partitionBy(F.col("day").isNull()).orderBy("day")
    )
    gap_days = F.zeroifnull(F.datediff(next_load_day, "day") - 1)
    calendar = loads.withColumn("gap", gap_days).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "gap"))
    )
    is_load_day = F.col("offset") == 0
    return calendar.select(
        F.date_add("day", "offset").alias("load_day"),
        F.when(is_load_day, F.col("rows")).otherwise(0).alias("bronze_rows"),
        F.when(is_load_day, F.col("files")).otherwise(0).alias("file_count"),
        F.when(is_load_day, 0).otherwise(F.col("gap")).alias("gap_days"),
    )
