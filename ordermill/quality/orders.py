"""Audits of how the silver validation rules affect bronze orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import is_finite
from ordermill.functions.text import trim_and_lower, is_filled
from ordermill.operators import windows
from ordermill.operators.joins import join_dimension, union_by_name
from ordermill.operators.rules import REJECTION_REASON_COLUMN, Rule, first_failed_rule
from ordermill.operators.sampling import sample_per_group
from ordermill.operators.skew import detect_hot_keys, hash_prefixed_keys
from ordermill.plans.orders import (
    ARRIVAL_ORDER,
    DUPLICATE_RULE,
    STANDARD_RULES,
    classify_fields,
    classify_orders,
    derive_measures,
    add_parsed_columns,
    nullify_blank_ids,
    prepare_for_validation,
    filter_field_valid_orders,
    get_valid_first_arrivals,
)
from ordermill.plans.products import UNKNOWN, get_complete_products, is_complete
from ordermill.plans.sales import total_orders, total_sales
from ordermill.schemas import RAW_ORDERS
from ordermill.sources.lake import SilverTables


def reconcile_order_counts(orders: DataFrame, silver: SilverTables) -> DataFrame:
    """Count bronze and silver rows per load; curated plus rejected should equal bronze."""

    def select_flags(df: DataFrame, **flags: Column) -> DataFrame:
        return df.withColumns(flags).select("load_date", *flags)

    always_true = F.lit(True)
    is_unknown = F.col("product_name") == UNKNOWN
    is_duplicate = F.col(REJECTION_REASON_COLUMN) == DUPLICATE_RULE.code
    flagged = union_by_name(
        select_flags(orders, bronze_rows=always_true),
        select_flags(
            silver.curated.read(), curated_rows=always_true, unknown_rows=is_unknown
        ),
        select_flags(
            silver.rejected.read(),
            rejected_rows=always_true,
            duplicate_rows=is_duplicate,
        ),
    )
    count_columns = (
        "bronze_rows",
        "curated_rows",
        "rejected_rows",
        "duplicate_rows",
        "unknown_rows",
    )
    return flagged.groupBy("load_date").agg(
        *(F.count_if(name).alias(name) for name in count_columns)
    )


def find_rule_violations(orders: DataFrame, rule_code: str) -> DataFrame:
    """Return the rows that violate a standard rule, with lineage, regardless of other rules."""
    classify = classify_orders if rule_code == DUPLICATE_RULE.code else classify_fields
    violations = classify(orders).where(dict(STANDARD_RULES)[rule_code])
    return violations.select(
        *RAW_ORDERS.names, "source_file_name", "load_date", REJECTION_REASON_COLUMN
    )


def compute_rule_change_impact(
    orders: DataFrame,
    proposed_rules: Sequence[Rule],
    current_rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Total the rows and finite sales that a rule change would reclassify, by old and new outcome.

    Both rule lists are evaluated in one pass, and nothing is written.
    """
    outcomes = {
        name: F.coalesce(first_failed_rule(rules), F.lit("CURATED"))
        for name, rules in (
            ("current_outcome", current_rules),
            ("proposed_outcome", proposed_rules),
        )
    }
    amount = F.col("quantity") * F.col("unit_price")
    return (
        prepare_for_validation(orders)
        .withColumns(
            {**outcomes, "order_amount": F.when(is_finite(amount), amount).otherwise(0)}
        )
        .groupBy(*outcomes)
        .agg(F.count("*").alias("order_rows"), total_sales())
        .where(F.col("current_outcome") != F.col("proposed_outcome"))
    )


def add_arrival_number(
    orders: DataFrame, **window_functions: windows.AnalyticFunction
) -> DataFrame:
    """Add ``arrival_no``, the row number per order id; null and blank ids share one partition."""
    cleaned = nullify_blank_ids(orders)
    hot_keys = detect_hot_keys(cleaned, "order_id")
    return windows.apply_group_windows(
        cleaned,
        hot_keys,
        ARRIVAL_ORDER,
        arrival_no=windows.row_number(),
        **window_functions,
    )


def audit_duplicates(orders: DataFrame) -> DataFrame:
    """Return every row of each duplicated order id, with the fields that differ from the first."""
    compared_columns = [name for name in RAW_ORDERS.names if name != "order_id"]
    arrivals = add_arrival_number(
        orders.where(is_filled("order_id")),
        first=windows.first_row(*compared_columns),
        arrivals=windows.group_sum(F.lit(1)),
    )
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col("first")[name]), name)
        for name in compared_columns
    )
    return arrivals.where(F.col("arrivals") > 1).select(
        "order_id",
        "arrival_no",
        "load_date",
        "source_file_name",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
    )


def count_status_changes(orders: DataFrame) -> DataFrame:
    """Count status changes between consecutive valid versions of an order, by old and new status.

    Silver keeps only an order's first row, so these changes never reach gold.
    """
    versions = windows.apply_group_windows(
        filter_field_valid_orders(orders),
        detect_hot_keys(orders, "order_id"),
        ARRIVAL_ORDER,
        before=windows.previous_row("clean_status"),
    )
    changes = derive_measures(
        versions.where(F.col("before") != F.struct("clean_status"))
    )
    return changes.groupBy(
        F.col("before.clean_status").alias("old_status"),
        F.col("clean_status").alias("new_status"),
    ).agg(F.count("*").alias("changes"), total_orders(), total_sales())


def find_lost_corrections(orders: DataFrame) -> DataFrame:
    """Find orders missing from sales because an invalid first row blocks a later valid one."""
    record = F.struct(*ARRIVAL_ORDER, REJECTION_REASON_COLUMN)
    is_valid = F.col(REJECTION_REASON_COLUMN).isNull()
    earliest = (
        classify_fields(orders)
        .groupBy(*hash_prefixed_keys("order_id"))
        .agg(
            F.min(F.when(~is_valid, record)).alias("bad"),
            F.min(F.when(is_valid, record)).alias("good"),
        )
    )
    lost_corrections = earliest.where(F.col("bad") < F.col("good")).select(
        "good.*", "bad"
    )
    return derive_measures(add_parsed_columns(lost_corrections)).select(
        "order_id",
        F.col("bad")[REJECTION_REASON_COLUMN].alias("first_reason"),
        F.col("bad.load_date").alias("first_load_date"),
        F.col("load_date").alias("corrected_load_date"),
        "order_date",
        F.col("order_amount").alias("lost_amount"),
    )


def diagnose_unknown_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Report unmatched product ids in valid orders, with their sales and the likely cause."""
    product_sales = (
        derive_measures(get_valid_first_arrivals(orders))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("total_orders"),
            total_sales(),
            F.min("order_date").alias("first_order_date"),
        )
    )
    completeness = products.groupBy("product_id").agg(
        F.bool_or(is_complete()).alias("usable")
    )
    suggested_ids = (
        get_complete_products(products)
        .groupBy(trim_and_lower("product_id").alias("folded"))
        .agg(F.min("product_id").alias("suggested_id"))
    )
    unmatched = join_dimension(product_sales, completeness, "product_id").where(
        ~F.col("usable").eqNullSafe(True)
    )
    cause = (
        F.when(F.col("usable").isNotNull(), "INCOMPLETE")
        .when(F.col("suggested_id").isNotNull(), "SPELLING")
        .otherwise("NOT_LISTED")
    )
    return join_dimension(
        unmatched.withColumn("folded", trim_and_lower("product_id")),
        suggested_ids,
        "folded",
    ).select(
        "product_id",
        cause.alias("cause"),
        "suggested_id",
        "total_orders",
        "total_sales",
        "first_order_date",
    )


def sample_rejects(
    rejected: DataFrame, per_reason: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejected rows per reason for manual review."""
    review_columns = ("raw_record", "source_file_name", "load_date")
    sampled = sample_per_group(
        rejected.select(REJECTION_REASON_COLUMN, *review_columns),
        REJECTION_REASON_COLUMN,
        per_reason,
        seed,
    )
    return sampled.select(
        REJECTION_REASON_COLUMN,
        "sample_no",
        F.col("group_rows").alias("reason_rows"),
        *review_columns,
    )
