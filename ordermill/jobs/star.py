"""Publish curated orders as a star schema with date, customer and product dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators import windows
from ordermill.operators.joins import join_dimension
from ordermill.plans.sales import filter_sales
from ordermill.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    RAW_PRODUCTS,
    STRING,
    build_schema,
)
from ordermill.session import run_concurrently
from ordermill.sources.filesystem import join_path
from ordermill.sources.table import Table

DATES = build_schema(
    date_key=INT, order_date=DATE, quarter=INT, month=INT, weekday=INT, year=INT
)
FACTS = build_schema(
    order_id=STRING,
    date_key=INT,
    customer_key=LONG,
    product_key=LONG,
    quantity=INT,
    unit_price=DOUBLE,
    order_amount=DOUBLE,
    order_status=STRING,
    load_date=STRING,
)


class Dimension(NamedTuple):
    """A dimension table with consecutive surrogate keys starting at 1.

    A member is a distinct combination of attributes, compared with exact, null-safe equality.
    Members added in the same batch share a ``first_key`` partition.
    """

    table: Table
    key: str
    attributes: list[str]

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, key: str, attributes: StructType
    ) -> Dimension:
        """Return the dimension stored at ``path``."""
        schema = build_schema(build_schema(**{key: LONG}), attributes, first_key=LONG)
        return cls(Table(spark, path, schema, "first_key"), key, attributes.names)

    def add_members(self, df: DataFrame) -> None:
        """Insert the new members in ``df``, assigning them the next surrogate keys."""
        self.table.finish_rewrites()
        stored = self.table.read_or_empty()
        max_key = stored.agg(F.max(self.key)).first()[0] or 0
        new_members = (
            df.select(self.attributes)
            .distinct()
            .subtract(stored.select(self.attributes))
        )
        numbered = windows.apply_global_windows(
            new_members, self.attributes, place=windows.row_number()
        )
        key_columns = {
            self.key: F.col("place") + max_key,
            "first_key": F.lit(max_key + 1).cast(LONG),
        }
        # An interrupted rewrite is completed on retry; a partial append could leave key gaps.
        self.table.rewrite_partitions(numbered.withColumns(key_columns))

    def attach_key(self, df: DataFrame) -> DataFrame:
        """Look up and add the surrogate key for each row."""
        member = F.struct(*self.attributes).alias("member")
        key_lookup = self.table.read().select(member, self.key)
        return join_dimension(df.select("*", member), key_lookup, "member").drop(
            "member"
        )


class Star(NamedTuple):
    """The fact table and three dimensions of the star schema."""

    facts: Table
    dates: Table
    customers: Dimension
    products: Dimension

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Star:
        """Return the star schema stored under ``path``."""
        customer_schema = build_schema(customer_id=STRING)
        return cls(
            Table(spark, join_path(path, "fact_orders"), FACTS),
            Table(spark, join_path(path, "dim_date"), DATES, "year"),
            Dimension.at(
                spark, join_path(path, "dim_customer"), "customer_key", customer_schema
            ),
            Dimension.at(
                spark, join_path(path, "dim_product"), "product_key", RAW_PRODUCTS
            ),
        )

    def joined(self) -> DataFrame:
        """Return the fact table joined to all three dimensions."""
        df = join_dimension(self.facts.read(), self.dates.read(), "date_key")
        for dimension in (self.customers, self.products):
            df = join_dimension(
                df, dimension.table.read().drop("first_key"), dimension.key
            )
        return df


def publish_loads(curated: DataFrame, star: Star) -> None:
    """Idempotently publish the sales from complete loads. Published keys never change.

    Dimensions are written before the facts that reference them. Rerun after an interruption.
    """
    sales = filter_sales(curated).withColumn("date_key", _date_key())
    run_concurrently(
        curated.sparkSession,
        lambda: _add_dates(sales, star.dates),
        lambda: star.customers.add_members(sales),
        lambda: star.products.add_members(sales),
    )
    star.facts.replace_partitions(
        star.products.attach_key(star.customers.attach_key(sales))
    )


def _date_key() -> Column:
    return (
        F.year("order_date") * 10_000
        + F.month("order_date") * 100
        + F.day("order_date")
    )


def _add_dates(sales: DataFrame, dim_date: Table) -> None:
    order_dates = sales.select("date_key", "order_date").distinct()
    date_parts = {
        func.__name__: func("order_date")
        for func in (F.quarter, F.month, F.weekday, F.year)
    }
    dim_date.append(
        order_dates.join(dim_date.read_or_empty(), "date_key", "left_anti").withColumns(
            date_parts
        )
    )
