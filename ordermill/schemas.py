"""Schema definitions for the raw, bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ORDERS = build_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    order_date=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    order_status=STRING,
)
RAW_PRODUCTS = build_schema(
    product_id=STRING, product_name=STRING, category=STRING, brand=STRING
)
FEEDS = {"orders": RAW_ORDERS, "products": RAW_PRODUCTS}

# Raw source files archived as a table, one row per line.
LINE_ARCHIVE = build_schema(file_path=STRING, line_no=LONG, line_text=STRING)

LINEAGE = build_schema(
    source_file_name=STRING,
    ingestion_timestamp=TIMESTAMP,
    load_date=STRING,
    pipeline_run_id=STRING,
)
BRONZE_ORDERS = build_schema(RAW_ORDERS, LINEAGE)
BRONZE_PRODUCTS = build_schema(RAW_PRODUCTS, LINEAGE)

# Ingestion also stores the raw text of corrupt records and each row's source file URI.
# Downstream layers read neither column, so they accept bronze tables without them.
INGEST_AUDIT = build_schema(corrupt_record=STRING, source_file_uri=STRING)

CURATED_ORDERS = build_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    brand=STRING,
    order_timestamp=TIMESTAMP,
    order_date=DATE,
    quantity=INT,
    unit_price=DOUBLE,
    order_amount=DOUBLE,
    order_status=STRING,
    load_date=STRING,
    pipeline_run_id=STRING,
)
REJECTED_ORDERS = build_schema(
    raw_record=STRING,
    rejection_reason=STRING,
    source_file_name=STRING,
    load_date=STRING,
    pipeline_run_id=STRING,
)

# The key of a record with an invalid date, its corrected timestamp, and the replay run that fixed it.
MISDATED_RECORD = build_schema(
    order_id=STRING, load_date=STRING, source_file_name=STRING, order_date=STRING
)
TIME_CORRECTIONS = build_schema(
    MISDATED_RECORD, order_timestamp=TIMESTAMP, replay_run_id=STRING
)

PRODUCT_SALES_KEY = build_schema(
    order_date=DATE, product_id=STRING, product_name=STRING, category=STRING
)
CATEGORY_SALES_KEY = build_schema(order_date=DATE, category=STRING)


def gold_schema(key_schema: StructType, count_type: DataType = INT) -> StructType:
    """Build a gold table schema. Use ``count_type=LONG`` above two billion units per day."""
    return build_schema(
        key_schema,
        total_orders=count_type,
        total_quantity=count_type,
        total_sales=DOUBLE,
    )


DAILY_PRODUCT_SALES = gold_schema(PRODUCT_SALES_KEY)
CATEGORY_SALES = gold_schema(CATEGORY_SALES_KEY)
