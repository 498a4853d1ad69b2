"""Bronze orders that fail each validation rule, for drilling into ``rule_failure_counts``.

``rejection_reason`` is still the row's first failed rule, which may precede the queried rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.quality.orders import find_rule_violations
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import bronze_orders


def _rule_violations_sql(rule_code: str) -> str:
    return f"""WITH {sql.ORDER_CTES}
SELECT {sql.ORDER_FIELDS}, source_file_name, load_date, rejection_reason
FROM classified WHERE {sql.RULE_CONDITIONS[rule_code]}"""


def rule_null_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a null or blank order ID."""
    return find_rule_violations(bronze_orders(spark, folder), "NULL_ORDER_ID")


RULE_NULL_ORDER_ID_SQL = _rule_violations_sql("NULL_ORDER_ID")


def rule_null_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a null or blank customer ID."""
    return find_rule_violations(bronze_orders(spark, folder), "NULL_CUSTOMER_ID")


RULE_NULL_CUSTOMER_ID_SQL = _rule_violations_sql("NULL_CUSTOMER_ID")


def rule_null_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a null or blank product ID; IDs not in the product master are allowed."""
    return find_rule_violations(bronze_orders(spark, folder), "NULL_PRODUCT_ID")


RULE_NULL_PRODUCT_ID_SQL = _rule_violations_sql("NULL_PRODUCT_ID")


def rule_invalid_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose timestamp is missing, invalid or in an unexpected format."""
    return find_rule_violations(bronze_orders(spark, folder), "INVALID_ORDER_DATE")


RULE_INVALID_ORDER_DATE_SQL = _rule_violations_sql("INVALID_ORDER_DATE")


def rule_null_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a null quantity."""
    return find_rule_violations(bronze_orders(spark, folder), "NULL_QUANTITY")


RULE_NULL_QUANTITY_SQL = _rule_violations_sql("NULL_QUANTITY")


def rule_invalid_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a zero or negative quantity."""
    return find_rule_violations(bronze_orders(spark, folder), "INVALID_QUANTITY")


RULE_INVALID_QUANTITY_SQL = _rule_violations_sql("INVALID_QUANTITY")


def rule_null_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a null unit price."""
    return find_rule_violations(bronze_orders(spark, folder), "NULL_UNIT_PRICE")


RULE_NULL_UNIT_PRICE_SQL = _rule_violations_sql("NULL_UNIT_PRICE")


def rule_invalid_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a zero or negative unit price."""
    return find_rule_violations(bronze_orders(spark, folder), "INVALID_UNIT_PRICE")


RULE_INVALID_UNIT_PRICE_SQL = _rule_violations_sql("INVALID_UNIT_PRICE")


def rule_invalid_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a non-null status that is not an allowed value."""
    return find_rule_violations(bronze_orders(spark, folder), "INVALID_ORDER_STATUS")


RULE_INVALID_ORDER_STATUS_SQL = _rule_violations_sql("INVALID_ORDER_STATUS")


def rule_duplicate_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that duplicate the order ID of an earlier row."""
    return find_rule_violations(bronze_orders(spark, folder), "DUPLICATE_ORDER_ID")


RULE_DUPLICATE_ORDER_ID_SQL = _rule_violations_sql("DUPLICATE_ORDER_ID")
