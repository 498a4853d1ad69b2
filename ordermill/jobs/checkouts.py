"""Publish sales from a source that sends one nested record per checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill import schemas
from ordermill.operators.rules import filter_valid, filter_rejected
from ordermill.plans.checkouts import extract_checkout_lines
from ordermill.plans.orders import classify_fields, derive_measures, raw_record
from ordermill.plans.products import enrich_orders
from ordermill.plans.sales import gold_rows
from ordermill.session import run_concurrently
from ordermill.sources.table import Table
from ordermill.sources.workspace import cached

REJECTED_LINES = schemas.build_schema(
    raw_record=schemas.STRING,
    entry_no=schemas.INT,
    rejection_reason=schemas.STRING,
    load_date=schemas.STRING,
)


def publish_checkouts(
    checkouts: DataFrame, products: DataFrame, sales: Table, rejected: Table
) -> None:
    """Overwrite ``sales`` with aggregated valid line items and ``rejected`` with invalid ones.

    Line items in a checkout share its order id, so the deduplication rule does not apply.
    """
    with cached(classify_fields(extract_checkout_lines(checkouts))) as lines:
        enriched = enrich_orders(derive_measures(filter_valid(lines)), products)
        run_concurrently(
            checkouts.sparkSession,
            lambda: sales.replace(gold_rows(enriched, sales.schema)),
            lambda: rejected.replace(
                filter_rejected(lines).withColumn("raw_record", raw_record())
            ),
        )
