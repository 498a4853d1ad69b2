"""DataFrame helpers for metadata such as partition values and file names, not for table data."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, so the planner knows its size and no Python worker is needed."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_local_df(spark, [], schema)


def distinct_values(df: DataFrame, column: Column | str) -> set:
    """Collect the distinct values of a partition column, at most one per table partition.

    Dates are returned as strings because Python cannot represent year 0000.
    """
    values_df = df.select(column).toDF("value").distinct()
    if isinstance(values_df.schema["value"].dataType, DateType):
        values_df = values_df.selectExpr("string(value)")
    return {row[0] for row in values_df.collect()}
