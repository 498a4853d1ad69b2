"""Individual bronze-to-gold transformation steps, for tracing an order through the pipeline.

These are lazy views: none of them writes a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.rules import REJECTION_REASON_COLUMN
from ordermill.plans import orders, products, sales
from ordermill.quality.orders import add_arrival_number
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    FIRST_RUN_ID,
    bronze_orders,
    bronze_products,
    curated_orders,
)
from ordermill.schemas import (
    CATEGORY_SALES,
    DAILY_PRODUCT_SALES,
    RAW_ORDERS,
    RAW_PRODUCTS,
)

_ORIGIN = ("source_file_name", "load_date")


def _load_parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.add_parsed_columns(
        orders.nullify_blank_ids(bronze_orders(spark, folder))
    )


def _load_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.derive_measures(
        orders.get_valid_first_arrivals(bronze_orders(spark, folder))
    )


def _select_from_cte_sql(columns: str, from_clause: str) -> str:
    return f"WITH {sql.SILVER_CTES} SELECT {columns} FROM {from_clause}"


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze order's three IDs, with blanks set to null and other values unchanged."""
    return _load_parsed_orders(spark, folder).select(*orders.ID_COLUMNS)


BLANK_TO_NULL_SQL = _select_from_cte_sql("order_id, customer_id, product_id", "cleaned")


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw order status with its trimmed, lowercase form."""
    return _load_parsed_orders(spark, folder).select(
        "order_id", "order_status", "clean_status"
    )


NORMALIZE_STATUS_SQL = _select_from_cte_sql(
    "order_id, order_status, clean_status", "prepared"
)


def parse_order_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw order date with its parsed timestamp, or null if strict parsing fails."""
    return _load_parsed_orders(spark, folder).select(
        "order_id", "order_date", "order_timestamp"
    )


PARSE_ORDER_TIMESTAMP_SQL = _select_from_cte_sql(
    "order_id, order_date, order_timestamp", "prepared"
)


def pack_raw_record(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each bronze order to the JSON format used by the rejected table."""
    return _load_parsed_orders(spark, folder).select(
        orders.raw_record().alias("raw_record"), *_ORIGIN
    )


PACK_RAW_RECORD_SQL = _select_from_cte_sql(
    "raw_record, source_file_name, load_date", "prepared"
)


def rank_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Number the bronze rows for each order ID in arrival order."""
    ranked = add_arrival_number(bronze_orders(spark, folder))
    return ranked.select(*RAW_ORDERS.names, *_ORIGIN, "arrival_no")


RANK_ORDER_ARRIVALS_SQL = _select_from_cte_sql(
    f"{sql.ORDER_FIELDS}, source_file_name, load_date, arrival_no", "prepared"
)


def classify_first_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bronze order with its first failed standard rule, or null if it is valid."""
    return orders.classify_orders(bronze_orders(spark, folder)).select(
        *RAW_ORDERS.names, REJECTION_REASON_COLUMN
    )


CLASSIFY_FIRST_FAILURE_SQL = _select_from_cte_sql(
    f"{sql.ORDER_FIELDS}, {REJECTION_REASON_COLUMN}", "classified"
)


def split_valid_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and rejected rows per source file and load date."""
    classified = orders.classify_orders(bronze_orders(spark, folder))
    return classified.groupBy(*_ORIGIN).agg(
        F.count_if(F.col(REJECTION_REASON_COLUMN).isNull()).alias("valid_rows"),
        F.count(REJECTION_REASON_COLUMN).alias("rejected_rows"),
    )


SPLIT_VALID_REJECTED_SQL = f"""WITH {sql.ORDER_CTES}
SELECT source_file_name, load_date, count(*) - count({REJECTION_REASON_COLUMN}) AS valid_rows,
       count({REJECTION_REASON_COLUMN}) AS rejected_rows
FROM classified GROUP BY ALL"""


def derive_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the business date of each valid order."""
    return _load_valid_orders(spark, folder).select(
        "order_id", "order_timestamp", "order_date"
    )


DERIVE_ORDER_DATE_SQL = _select_from_cte_sql(
    "order_id, order_timestamp, order_date", "curated"
)


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the quantity and unit price of each valid order to their silver types."""
    return _load_valid_orders(spark, folder).select(
        "order_id", "quantity", "unit_price"
    )


CAST_MEASURES_SQL = _select_from_cte_sql("order_id, quantity, unit_price", "curated")


def derive_order_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrounded amount of each valid order."""
    return _load_valid_orders(spark, folder).select("order_id", "order_amount")


DERIVE_ORDER_AMOUNT_SQL = _select_from_cte_sql("order_id, order_amount", "curated")


def filter_complete_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product rows that have an ID and all three attributes."""
    complete_products = products.get_complete_products(bronze_products(spark, folder))
    return complete_products.select(*RAW_PRODUCTS.names, *_ORIGIN)


FILTER_COMPLETE_PRODUCTS_SQL = f"""WITH {sql.PRODUCT_CTES}
SELECT {sql.PRODUCT_FIELDS}, source_file_name, load_date FROM complete"""


def join_product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Left join valid orders to the product master; unmatched orders get null attributes."""
    valid_orders = _load_valid_orders(spark, folder).select("order_id", "product_id")
    return products.join_product_master(valid_orders, bronze_products(spark, folder))


JOIN_PRODUCT_LOOKUP_SQL = _select_from_cte_sql(
    "order_id, product_id, m.product_name, m.category, m.brand",
    "curated LEFT JOIN master AS m USING (product_id)",
)


def fill_unknown_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid order's product attributes, defaulting to ``UNKNOWN`` if unmatched."""
    return products.fill_unknown(join_product_lookup(spark, folder))


FILL_UNKNOWN_PRODUCT_SQL = _select_from_cte_sql(
    f"order_id, {sql.PRODUCT_FIELDS}", "curated"
)


def silver_orders_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that would be written to the curated table."""
    return orders.build_curated_orders(
        bronze_orders(spark, folder), bronze_products(spark, folder), FIRST_RUN_ID
    )


SILVER_ORDERS_CURATED_SQL = _select_from_cte_sql("*", "curated")


def silver_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that would be written to the rejected table."""
    return orders.to_rejected_rows(
        orders.classify_orders(bronze_orders(spark, folder)), FIRST_RUN_ID
    )


SILVER_REJECTED_ORDERS_SQL = _select_from_cte_sql("*", "rejected")


def filter_gold_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated orders that count as sales in the gold layer."""
    return sales.filter_sales(curated_orders(spark, folder))


FILTER_GOLD_GUARD_SQL = f"""WITH {sql.SALES_CTE}
SELECT * REPLACE ({sql.to_utc("order_timestamp")}) FROM sales"""


def agg_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct order count per day."""
    return (
        filter_gold_guard(spark, folder).groupBy("order_date").agg(sales.total_orders())
    )


AGG_DISTINCT_ORDERS_SQL = f"""WITH {sql.SALES_CTE}
SELECT order_date, count(DISTINCT order_id) AS total_orders FROM sales GROUP BY ALL"""


def agg_total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return total units sold per day."""
    return (
        filter_gold_guard(spark, folder)
        .groupBy("order_date")
        .agg(sales.total_quantity())
    )


AGG_TOTAL_QUANTITY_SQL = f"""WITH {sql.SALES_CTE}
SELECT order_date, sum(quantity)::BIGINT AS total_quantity FROM sales GROUP BY ALL"""


def agg_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per day, rounded to cents after summing."""
    return (
        filter_gold_guard(spark, folder).groupBy("order_date").agg(sales.total_sales())
    )


AGG_TOTAL_SALES_SQL = f"""WITH {sql.SALES_CTE}
SELECT order_date, {sql.TOTAL_SALES} FROM sales GROUP BY ALL"""


def gold_daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales per product directly from bronze, counting only valid orders."""
    return sales.gold_rows(
        silver_orders_curated(spark, folder), DAILY_PRODUCT_SALES, unique=True
    )


GOLD_DAILY_PRODUCT_SALES_SQL = (
    f"WITH {sql.SILVER_CTES} {sql.SELECT_PRODUCT_SALES} FROM curated GROUP BY ALL"
)


def gold_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales per category directly from bronze, counting only valid orders."""
    return sales.gold_rows(
        silver_orders_curated(spark, folder), CATEGORY_SALES, unique=True
    )


GOLD_CATEGORY_SALES_SQL = (
    f"WITH {sql.SILVER_CTES} {sql.SELECT_CATEGORY_SALES} FROM curated GROUP BY ALL"
)
