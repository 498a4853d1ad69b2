"""Bronze table readers for the silver layer that handle schema drift between appends."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from ordermill.functions.columns import quoted
from ordermill.functions.numbers import fits_int
from ordermill.operators.joins import union_by_name
from ordermill.operators.parsing import source_name
from ordermill.schemas import DOUBLE, FEEDS, INT, LINEAGE, STRING, build_schema
from ordermill.session import run_concurrently
from ordermill.sources.table import Table

# Matches numbers in a column that was widened to string because it also held non-numeric values.
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def read_bronze(spark: SparkSession, path: str, feed: StructType) -> DataFrame:
    """Read the feed and lineage columns of every row in a bronze table.

    Fields missing from an append are null, and string fields stored as another type become JSON
    text. Numeric fields are null unless the value is a number or numeric string. Integer fields
    must fit in 32 bits; if any append could contain fractions, the column is returned as a double
    so it can be validated before truncation.
    """
    table = Table(spark, path, build_schema(feed, LINEAGE))
    return union_by_name(
        *(_conform_to_schema(df, feed) for df in table.generations() or [table.read()])
    )


def read_feeds(
    spark: SparkSession, orders_path: str, products_path: str
) -> list[DataFrame]:
    """Read orders and products concurrently with ``read_bronze``."""
    sources = zip((orders_path, products_path), FEEDS.values())
    return run_concurrently(
        spark, *(partial(read_bronze, spark, *source) for source in sources)
    )


def _conform_to_schema(df: DataFrame, feed: StructType) -> DataFrame:
    fields = {source_name(field): field for field in df.schema}

    def conform_column(name: str, declared_type: DataType) -> Column:
        if name not in fields:
            return F.lit(None).cast(declared_type)
        return _cast_to_declared_type(
            F.col(quoted(fields[name].name)), fields[name].dataType, declared_type
        )

    return df.select(
        *(conform_column(f.name, f.dataType).alias(f.name) for f in feed),
        *LINEAGE.names,
    )


def _cast_to_declared_type(
    column: Column, stored_type: DataType, declared_type: DataType
) -> Column:
    if stored_type == declared_type:
        return column
    if declared_type == STRING:
        return (
            column.cast(STRING)
            if isinstance(stored_type, AtomicType)
            else F.to_json(column)
        )
    if declared_type == INT and isinstance(stored_type, IntegralType):
        return column.try_cast(INT)
    if stored_type == STRING:
        number = F.when(column.rlike(_NUMBER_PATTERN), column.try_cast(DOUBLE))
    elif isinstance(stored_type, NumericType):
        number = column.cast(DOUBLE)
    else:
        return F.lit(None).cast(declared_type)
    return F.when(fits_int(number), number) if declared_type == INT else number
