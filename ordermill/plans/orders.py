"""Bronze-to-silver orders: cleaning, the ten validation rules, and curated and rejected outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import blank_to_null, trim_and_lower
from ordermill.functions.times import parse_order_time, utc_day
from ordermill.operators.dedup import flag_rare_repeats, flag_repeats, keep_first
from ordermill.operators.joins import join_dimension, union_by_name
from ordermill.operators.rules import (
    REJECTION_REASON_COLUMN,
    Rule,
    filter_valid,
    classify,
    filter_rejected,
)
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.lineage import arrival_order
from ordermill.plans.products import enrich_orders
from ordermill.schemas import (
    CURATED_ORDERS,
    MISDATED_RECORD,
    RAW_ORDERS,
    REJECTED_ORDERS,
)

ID_COLUMNS = ("order_id", "customer_id", "product_id")
ARRIVAL_ORDER = arrival_order(RAW_ORDERS.names)

# Allowed order statuses.
VALID_STATUSES = ("completed", "pending", "cancelled")

# The rejected table's reason codes, in priority order. Conditions can reference the bronze columns
# (with blank ids as null), plus ``order_timestamp``, ``clean_status`` and ``is_repeat``.
# A null status and a NaN price pass all of these rules.
FIELD_RULES = (
    Rule("NULL_ORDER_ID", "order_id IS NULL"),
    Rule("NULL_CUSTOMER_ID", "customer_id IS NULL"),
    Rule("NULL_PRODUCT_ID", "product_id IS NULL"),
    Rule("INVALID_ORDER_DATE", "order_timestamp IS NULL"),
    Rule("NULL_QUANTITY", "quantity IS NULL"),
    Rule("INVALID_QUANTITY", "quantity <= 0"),
    Rule("NULL_UNIT_PRICE", "unit_price IS NULL"),
    Rule("INVALID_UNIT_PRICE", "unit_price <= 0"),
    Rule("INVALID_ORDER_STATUS", f"clean_status NOT IN {VALID_STATUSES}"),
)
DUPLICATE_RULE = Rule("DUPLICATE_ORDER_ID", "is_repeat AND order_id IS NOT NULL")
STANDARD_RULES = (*FIELD_RULES, DUPLICATE_RULE)

# The standard rules plus checks for null statuses, non-finite prices and dates after the load date.
STRICT_RULES = (
    *FIELD_RULES,
    Rule("NULL_ORDER_STATUS", "order_status IS NULL"),
    Rule(
        "NON_FINITE_UNIT_PRICE", "isnan(unit_price) OR abs(unit_price) = double('inf')"
    ),
    Rule(
        "ORDER_AFTER_LOAD",
        "order_timestamp IS NOT NULL AND left(order_date, 10) > load_date",
    ),
    DUPLICATE_RULE,
)


def nullify_blank_ids(orders: DataFrame) -> DataFrame:
    """Replace blank ids with null. Other ids stay untrimmed and are matched exactly."""
    return orders.withColumns({name: blank_to_null(name) for name in ID_COLUMNS})


def add_parsed_columns(orders: DataFrame) -> DataFrame:
    """Add ``order_timestamp`` and ``clean_status``, keeping the raw source columns."""
    return orders.withColumns(
        {
            "order_timestamp": parse_order_time(F.col("order_date")),
            "clean_status": trim_and_lower("order_status"),
        }
    )


def prepare_for_validation(
    orders: DataFrame, other_load_keys: DataFrame | None = None, *, bulk: bool = False
) -> DataFrame:
    """Return every bronze row with all the columns that validation rules can reference.

    Duplicates are flagged before validation, so a correction of an invalid row is a duplicate.
    If ``orders`` covers only some loads, ``other_load_keys`` supplies the ``order_id`` and
    ``load_date`` of rows in other loads, which are included in the ranking and then dropped.
    ``bulk`` returns the same rows, but finds the duplicate ids first to shuffle only their rows.
    """

    def flag_duplicates(df: DataFrame) -> DataFrame:
        flag_fn = flag_rare_repeats if bulk else flag_repeats
        return flag_fn(df, detect_hot_keys(df, "order_id"), ARRIVAL_ORDER, "is_repeat")

    cleaned = nullify_blank_ids(orders)
    if other_load_keys is None:
        return add_parsed_columns(flag_duplicates(cleaned))
    combined = union_by_name(cleaned.withColumn("_own", F.lit(True)), other_load_keys)
    return add_parsed_columns(flag_duplicates(combined).where("_own").drop("_own"))


def classify_orders(
    orders: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return every bronze row with its ``rejection_reason``, which is null for valid rows."""
    return classify(prepare_for_validation(orders), rules)


def classify_fields(orders: DataFrame) -> DataFrame:
    """Apply the field rules without the duplicate check. Requires no shuffle or state."""
    return classify(add_parsed_columns(nullify_blank_ids(orders)), FIELD_RULES)


def filter_field_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the rows that pass the field rules, including duplicates."""
    return filter_valid(classify_fields(orders))


def get_valid_first_arrivals(orders: DataFrame) -> DataFrame:
    """Return the rows that pass the standard rules, for callers that do not need rejected rows."""
    return filter_field_valid_orders(
        keep_first(nullify_blank_ids(orders), ["order_id"], ARRIVAL_ORDER)
    )


def get_first_field_valid_records(reparsed: DataFrame) -> DataFrame:
    """Return the first record per order id that passes the field rules.

    Expects rejected records whose timestamps have been reparsed.
    """
    sort_order = ("load_date", "source_file_name", *RAW_ORDERS.names)
    return keep_first(
        filter_valid(classify(reparsed, FIELD_RULES)), ["order_id"], sort_order
    )


def recover_corrected_orders(
    classified: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Recover orders rejected for invalid dates by applying recorded timestamp corrections."""
    record = F.struct(*MISDATED_RECORD.names).alias("record")
    misdated = classified.where(F.col(REJECTION_REASON_COLUMN) == "INVALID_ORDER_DATE")
    misdated = misdated.drop("order_timestamp", REJECTION_REASON_COLUMN)
    timestamps = corrections.groupBy(record).agg(
        F.min("order_timestamp").alias("order_timestamp"),
        F.max("replay_run_id").alias("replay_run_id"),
    )
    return get_first_field_valid_records(
        join_dimension(misdated.select("*", record), timestamps, "record", how="inner")
    )


def derive_measures(valid_orders: DataFrame) -> DataFrame:
    """Derive silver columns for valid rows. The amount uses the quantity before its cast to int."""
    return valid_orders.withColumns(
        {
            "order_date": utc_day("order_timestamp"),
            "quantity": F.col("quantity").cast("int"),
            "unit_price": F.col("unit_price").cast("double"),
            "order_amount": F.col("quantity") * F.col("unit_price").cast("double"),
            "order_status": F.col("clean_status"),
        }
    )


def to_curated_rows(
    valid_orders: DataFrame, products: DataFrame, run_id: Column | str
) -> DataFrame:
    """Enrich valid orders and project them to the curated table's schema."""
    enriched = derive_measures(enrich_orders(valid_orders, products))
    return enriched.withColumn("pipeline_run_id", F.lit(run_id)).select(
        *CURATED_ORDERS.names
    )


def raw_record() -> Column:
    """Serialize the seven source fields as compact JSON, omitting nulls."""
    return F.to_json(F.struct(*RAW_ORDERS.names), {"ignoreNullFields": "true"})


def to_rejected_rows(classified: DataFrame, run_id: str) -> DataFrame:
    """Select rejected rows and project them to the rejected table's schema."""
    audit_cols = {"raw_record": raw_record(), "pipeline_run_id": F.lit(run_id)}
    return (
        filter_rejected(classified)
        .withColumns(audit_cols)
        .select(*REJECTED_ORDERS.names)
    )


def build_curated_orders(
    orders: DataFrame, products: DataFrame, run_id: str
) -> DataFrame:
    """Build curated orders from the bronze tables using the standard rules, as one lazy plan."""
    return to_curated_rows(get_valid_first_arrivals(orders), products, run_id)
