"""The standard directory layout for all data lake layers under a single root."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType

from ordermill import schemas
from ordermill.sources.amendments import Amendments
from ordermill.sources.filesystem import join_path
from ordermill.sources.table import Table
from ordermill.sources.workspace import create_scratch_folder


def bronze_table(spark: SparkSession, path: str, feed_schema: StructType) -> Table:
    """Return a bronze table with the ingest schema: source fields, lineage and audit columns."""
    return Table(
        spark,
        path,
        schemas.build_schema(feed_schema, schemas.LINEAGE, schemas.INGEST_AUDIT),
    )


class SilverTables(NamedTuple):
    """The curated and rejected tables, which together contain each bronze order exactly once."""

    curated: Table
    rejected: Table

    @classmethod
    def at(
        cls, spark: SparkSession, curated_path: str, rejected_path: str
    ) -> SilverTables:
        """Return the silver tables at the given paths."""
        return cls(
            Table(spark, curated_path, schemas.CURATED_ORDERS),
            Table(spark, rejected_path, schemas.REJECTED_ORDERS),
        )

    @property
    def amendments(self) -> Amendments:
        """The withdrawals and corrections that apply to these tables."""
        return Amendments(self.curated)


class GoldTables(NamedTuple):
    """The two published sales tables. Field names match the table names that analysts use."""

    daily_product_sales: Table
    category_sales: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        product_sales_path: str,
        category_sales_path: str,
        count_type: DataType = schemas.INT,
    ) -> GoldTables:
        """Return the gold tables at the given paths."""
        product_schema = schemas.gold_schema(schemas.PRODUCT_SALES_KEY, count_type)
        category_schema = schemas.gold_schema(schemas.CATEGORY_SALES_KEY, count_type)
        return cls(
            Table(spark, product_sales_path, product_schema, "order_date"),
            Table(spark, category_sales_path, category_schema, "order_date"),
        )


@dataclass(frozen=True)
class Lake:
    """Tables stored at ``<root>/<layer>/<name>``. Directories are created on first write."""

    spark: SparkSession
    root: str
    count_type: DataType = schemas.INT

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table, or of a feed's source files in the ``raw`` layer."""
        return join_path(self.root, layer, name)

    def table(
        self, layer: str, name: str, schema: StructType, partition: str = "load_date"
    ) -> Table:
        """Return a table with a custom name and schema in the given layer."""
        return Table(self.spark, self.path(layer, name), schema, partition)

    def bronze(self, feed: str) -> Table:
        """Return the bronze table for the ``orders`` or ``products`` feed."""
        return bronze_table(self.spark, self.path("bronze", feed), schemas.FEEDS[feed])

    @property
    def silver(self) -> SilverTables:
        """Curated and rejected orders."""
        paths = self.path("silver", "orders_curated"), self.path(
            "silver", "rejected_orders"
        )
        return SilverTables.at(self.spark, *paths)

    @property
    def gold(self) -> GoldTables:
        """Daily sales by product and by category."""
        paths = (self.path("gold", name) for name in GoldTables._fields)
        return GoldTables.at(self.spark, *paths, self.count_type)
