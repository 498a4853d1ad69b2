"""Standalone queries for the bronze layer's reads, writes and lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.columns import quoted
from ordermill.operators.conform import conform_to_schema, count_validation_statuses
from ordermill.operators.flatten import flatten_all
from ordermill.operators.parsing import infer_schema, parse_records
from ordermill.plans.lineage import IngestRun
from ordermill.plans.products import get_complete_products
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    RUN_TIMESTAMP,
    FIRST_RUN_ID,
    PRODUCT_HISTORY_END,
    bronze_orders,
    bronze_products,
    stage_raw_files,
    read_line_archive,
    is_loaded_by,
)
from ordermill.schemas import BRONZE_PRODUCTS, CURATED_ORDERS, LINEAGE, RAW_ORDERS
from ordermill.sources.exports import export_path
from ordermill.sources.lake import Lake
from ordermill.sources.lines import read_lines
from ordermill.sources.table import Table

_RUN = IngestRun(FIRST_RUN_ID, clock=RUN_TIMESTAMP)
_STORED_PRODUCTS = f"SELECT * REPLACE ({sql.to_utc('ingestion_timestamp')})"
_FILE_NAME = "string_split(file_path, '/')[-1] AS source_file_name"
_PATH_DATE = r"nullif(regexp_extract(file_path, 'load_date=(\d{4}-\d\d-\d\d)', 1), '') AS load_date"
_CLOCK = "TIMESTAMP '2026-03-29 01:00:00' AS ingestion_timestamp"


def _read_raw_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(
        spark,
        stage_raw_files(Lake.scratch(spark), folder, ["orders"]).path("raw", "orders"),
    )


def _create_empty_product_table(spark: SparkSession) -> Table:
    return Lake.scratch(spark).table("bronze", "products", BRONZE_PRODUCTS)


def _read_lines_with_lineage(
    spark: SparkSession, folder: str, lineage_column: str, run: IngestRun = _RUN
) -> DataFrame:
    return run.stamp(read_line_archive(spark, folder, "orders")).select(
        "file_path", "line_no", lineage_column
    )


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw order files with the declared schema, keeping corrupt records as text."""
    records = parse_records(_read_raw_order_lines(spark, folder), RAW_ORDERS)
    return records.select(*RAW_ORDERS.names, "corrupt_record")


SCAN_JSON_SQL = (
    f"WITH {sql.INGEST_CTES} SELECT {sql.ORDER_FIELDS}, corrupt_record FROM order_lines"
)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the curated table with its declared schema."""
    return Table(spark, export_path(folder, "curated_orders"), CURATED_ORDERS).read()


SCAN_PARQUET_SQL = (
    f"SELECT * REPLACE ({sql.to_utc('order_timestamp')}) FROM curated_orders"
)


def scan_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write a product table and count rows per load, reading load dates from partition paths."""
    table = _create_empty_product_table(spark)
    table.replace(bronze_products(spark, folder))
    return table.read().groupBy("load_date").agg(F.count("*").alias("bronze_rows"))


SCAN_PARTITIONED_SQL = (
    "SELECT load_date, count(*) AS bronze_rows FROM bronze_products GROUP BY ALL"
)


def sink_append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append historical loads and then newer loads to a product table, and read it back."""
    table = _create_empty_product_table(spark)
    is_historical = is_loaded_by(PRODUCT_HISTORY_END)
    for load_filter in (is_historical, ~is_historical):
        table.append(bronze_products(spark, folder).where(load_filter))
    return table.read()


SINK_APPEND_PARTITIONED_SQL = f"{_STORED_PRODUCTS} FROM bronze_products"


def sink_overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a product table's newer partitions with their complete rows, and read it back."""
    table = _create_empty_product_table(spark)
    products = bronze_products(spark, folder)
    table.replace(products)
    table.replace_partitions(
        get_complete_products(products).where(~is_loaded_by(PRODUCT_HISTORY_END))
    )
    return table.read()


SINK_OVERWRITE_PARTITIONS_SQL = f"""WITH {sql.PRODUCT_CTES},
later AS (SELECT * EXCLUDE (arrival_no) FROM complete WHERE load_date > '{PRODUCT_HISTORY_END}')
{_STORED_PRODUCTS}
FROM (FROM later UNION ALL FROM bronze_products ANTI JOIN later USING (load_date))"""


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Add all four lineage columns to each raw order line."""
    return _RUN.stamp(_read_raw_order_lines(spark, folder)).select(
        "line_text", *LINEAGE.names
    )


ADD_LINEAGE_SQL = f"""
SELECT line_text, {_FILE_NAME}, {_CLOCK}, {_PATH_DATE}, 'run_a' AS pipeline_run_id
FROM raw_order_lines"""


def lineage_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source file name for each order line."""
    return _read_lines_with_lineage(spark, folder, "source_file_name")


LINEAGE_SOURCE_FILE_SQL = (
    f"SELECT file_path, line_no, {_FILE_NAME} FROM raw_order_lines"
)


def lineage_ingestion_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run's ingestion timestamp for each order line."""
    return _read_lines_with_lineage(spark, folder, "ingestion_timestamp")


LINEAGE_INGESTION_TIME_SQL = f"SELECT file_path, line_no, {_CLOCK} FROM raw_order_lines"


def lineage_run_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pipeline run id for each order line."""
    return _read_lines_with_lineage(spark, folder, "pipeline_run_id")


LINEAGE_RUN_ID_SQL = (
    "SELECT file_path, line_no, 'run_a' AS pipeline_run_id FROM raw_order_lines"
)


def load_date_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each order line's load date from its file path; null if the path has no date."""
    return _read_lines_with_lineage(spark, folder, "load_date")


LOAD_DATE_FROM_PATH_SQL = (
    f"SELECT file_path, line_no, {_PATH_DATE} FROM raw_order_lines"
)


def load_date_static(
    spark: SparkSession, folder: str, load_date: str = "2026-04-01"
) -> DataFrame:
    """Assign the given ``load_date`` to each order line."""
    return _read_lines_with_lineage(
        spark, folder, "load_date", IngestRun(FIRST_RUN_ID, "STATIC", load_date)
    )


LOAD_DATE_STATIC_SQL = (
    "SELECT file_path, line_no, '2026-04-01' AS load_date FROM raw_order_lines"
)


def load_date_current(spark: SparkSession, folder: str) -> DataFrame:
    """Use the run date as each order line's load date."""
    return _read_lines_with_lineage(
        spark,
        folder,
        "load_date",
        IngestRun(FIRST_RUN_ID, "CURRENT_DATE", clock=RUN_TIMESTAMP),
    )


LOAD_DATE_CURRENT_SQL = (
    "SELECT file_path, line_no, '2026-03-29' AS load_date FROM raw_order_lines"
)


def validate_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate bronze order source fields against their silver types and count the statuses."""
    silver_schema = StructType([CURATED_ORDERS[name] for name in RAW_ORDERS.names])
    return count_validation_statuses(
        conform_to_schema(bronze_orders(spark, folder), silver_schema), silver_schema
    )


def flatten_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw orders with an inferred schema, flattening structs and exploding arrays."""
    lines = read_line_archive(spark, folder, "orders")
    schema = infer_schema(lines, RAW_ORDERS, reserved=())
    columns = map(quoted, ["file_path", "line_no", *schema.names])
    return flatten_all(parse_records(lines, schema).select(*columns))
