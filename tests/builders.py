"""Test helpers for building rows, writing files and simulating failures. Rows specify only overrides of valid defaults."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.operators.baskets import SMALL_BASKET_SETTING
from ordermill.operators.skew import HOT_KEY_ROWS_CONF
from ordermill.sources.frames import create_local_df
from ordermill.sources.lake import Lake
from ordermill.sources.table import Table

# Lets a few rows trigger the hot-key and large-basket code paths and run across multiple tasks.
LOW_THRESHOLD_CONFIG = {
    HOT_KEY_ROWS_CONF: "20",
    SMALL_BASKET_SETTING: "4",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

DAY_1 = "2026-03-01"
DAY_2 = "2026-03-02"
DAY_3 = "2026-03-03"
NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)

DEFAULT_ORDER = {
    "order_id": "O1",
    "customer_id": "C1",
    "product_id": "P1",
    "order_date": "2026-03-01 12:00:00",
    "quantity": 1,
    "unit_price": 10.0,
    "order_status": "completed",
}
DEFAULT_PRODUCT = {
    "product_id": "P1",
    "product_name": "Kettle",
    "category": "Kitchen",
    "brand": "Acme",
}
UNKNOWN_PRODUCT = dict.fromkeys(("product_name", "category", "brand"), "UNKNOWN")
_DEFAULT_LINEAGE = {
    "source_file_name": "a.json",
    "ingestion_timestamp": NOON,
    "load_date": DAY_1,
    "pipeline_run_id": "run_1",
}
_DEFAULT_SALE = {
    "order_timestamp": NOON,
    "order_date": NOON.date(),
    "order_amount": 10.0,
}


def march(day: int) -> date:
    return date(2026, 3, day)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def _create_df_with_defaults(
    spark: SparkSession, schema: StructType, defaults: dict, rows: tuple
) -> DataFrame:
    return create_local_df(
        spark, [map((defaults | row).get, schema.names) for row in rows], schema
    )


def bronze_orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return _create_df_with_defaults(
        spark, schemas.BRONZE_ORDERS, DEFAULT_ORDER | _DEFAULT_LINEAGE, rows
    )


def bronze_products(spark: SparkSession, *rows: dict) -> DataFrame:
    return _create_df_with_defaults(
        spark, schemas.BRONZE_PRODUCTS, DEFAULT_PRODUCT | _DEFAULT_LINEAGE, rows
    )


def curated_orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return _create_df_with_defaults(
        spark,
        schemas.CURATED_ORDERS,
        DEFAULT_ORDER | DEFAULT_PRODUCT | _DEFAULT_LINEAGE | _DEFAULT_SALE,
        rows,
    )


def write_raw_file(
    lake: Lake, feed: str, load_date: str, *records: dict | str, name: str = "a.json"
) -> None:
    """Write a JSON Lines file to the raw partition for a load date. Strings are written verbatim."""
    file_path = Path(lake.path("raw", feed), f"load_date={load_date}", name)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    file_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def data_files(table: Table, partition_value: object = "*") -> set[Path]:
    """Return the Parquet files in one or all partitions. File names change on every write."""
    return set(Path(table.path).glob(f"{table.partition}={partition_value}/*.parquet"))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    target_class: type,
    method_name: str,
    predicate: Callable[[object], bool] = lambda _: True,
) -> Iterator[None]:
    """Inject a crash before the method runs on a matching instance and assert the block raises it."""
    original_method = getattr(target_class, method_name)

    def patched_method(self, *args, **kwargs):
        if predicate(self):
            raise Stopped("the job was stopped here")
        return original_method(self, *args, **kwargs)

    with patch.object(target_class, method_name, patched_method), pytest.raises(
        Exception, match="was stopped here"
    ):
        yield


def crash_before_write(table: Table):
    """Inject a crash before a write to the table and assert the block raises it."""
    return stopping_at(Table, "_write", lambda target: target.path == table.path)
