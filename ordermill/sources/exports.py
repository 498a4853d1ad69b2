"""Readers for exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.sources.filesystem import join_path

LINE_ARCHIVES = {"orders": "raw_order_lines", "products": "raw_product_lines"}

_EXPORT_SCHEMAS = {
    "raw_order_lines": schemas.LINE_ARCHIVE,
    "raw_product_lines": schemas.LINE_ARCHIVE,
    "bronze_orders": schemas.BRONZE_ORDERS,
    "bronze_products": schemas.BRONZE_PRODUCTS,
    "curated_orders": schemas.CURATED_ORDERS,
}


def export_path(folder: str, table_name: str) -> str:
    """Return the path of an exported table."""
    return join_path(folder, f"{table_name}.parquet")


def read_export(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an exported table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(_EXPORT_SCHEMAS[table_name])
        if table_name in _EXPORT_SCHEMAS
        else spark.read
    )
    return reader.parquet(export_path(folder, table_name))
