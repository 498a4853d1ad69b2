"""Catalog registration and SQL access for gold tables."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from ordermill.functions.columns import quoted
from ordermill.sources import filesystem
from ordermill.sources.lake import GoldTables
from ordermill.sources.table import Table

_FOLDER_PROPERTY = "ordermill.folder"


def register_table(table: Table, database: str, name: str) -> str:
    """Register an external table without copying data and return its qualified name.

    The name is recorded in a marker file alongside the table so ``refresh_registered_tables`` can
    keep it in sync. Raises ValueError if the name is already registered for another location.
    """
    spark = table.spark
    full_name = f"{quoted(database)}.{quoted(name)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({table.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({quoted(table.partition)}) LOCATION :folder "
        f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = :folder)",
        args={"folder": table.path},
    )
    if not _is_registered_as(table, full_name):
        raise ValueError(
            f"{full_name} already names another table than the one at {table.path}"
        )
    filesystem.touch(
        spark, filesystem.join_path(table.beside("names"), quote(full_name, safe=""))
    )
    refresh_registered_tables(table)
    return full_name


def refresh_registered_tables(table: Table) -> None:
    """Sync partition metadata for each of the table's entries in the session catalog."""
    for marker_path in filesystem.list_dir(table.spark, table.beside("names")):
        full_name = unquote(marker_path.rpartition("/")[2])
        if table.spark.catalog.tableExists(full_name) and _is_registered_as(
            table, full_name
        ):
            table.spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")


def _is_registered_as(table: Table, full_name: str) -> bool:
    property_row = table.spark.sql(
        f"SHOW TBLPROPERTIES {full_name} ('{_FOLDER_PROPERTY}')"
    ).first()
    return property_row["value"] == table.path


def register_gold(gold: GoldTables, database: str) -> dict[str, str]:
    """Register both gold tables in an existing database and return their qualified names."""
    return {
        name: register_table(table, database, name)
        for name, table in gold._asdict().items()
    }


def query_gold(gold: GoldTables, sql: str) -> DataFrame:
    """Run any SQL query over ``daily_product_sales`` and ``category_sales`` as stored now."""
    for name, table in gold._asdict().items():
        table.read().createOrReplaceTempView(name)
    return gold.category_sales.spark.sql(sql)
