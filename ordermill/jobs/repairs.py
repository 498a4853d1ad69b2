"""Idempotent repair jobs for existing silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ordermill import schemas
from ordermill.functions.columns import null_safe_isin
from ordermill.functions.text import trim_and_lower
from ordermill.functions.times import DAY_FORMAT, ORDER_TIME_FORMAT, parse_time, utc_day
from ordermill.jobs.gold import publish, restate_dates, build_date_filter
from ordermill.operators import windows
from ordermill.operators.joins import join_dimension
from ordermill.operators.rules import REJECTION_REASON_COLUMN
from ordermill.operators.skew import detect_hot_keys
from ordermill.plans.orders import to_curated_rows, get_first_field_valid_records
from ordermill.plans.products import ATTRIBUTE_COLUMNS, UNKNOWN, build_product_master
from ordermill.plans.sales import filter_sales
from ordermill.sources.frames import distinct_values
from ordermill.sources.lake import GoldTables, SilverTables
from ordermill.sources.table import Table
from ordermill.sources.workspace import materialize, scratch_scope

# Order timestamp formats that upstream systems are known to send.
RECOVERABLE_FORMATS = (
    ORDER_TIME_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    DAY_FORMAT,
)

# Quantity may be fractional if the bronze schema was inferred.
_RECORDED_ORDER = schemas.build_schema(
    **{field.name: field.dataType for field in schemas.RAW_ORDERS}
    | {"quantity": schemas.DOUBLE}
)


def deduplicate_reruns(curated: DataFrame, target_path: str) -> Table:
    """Write curated orders deduplicated by order id, keeping the row from the latest run.

    ``copies`` is the id's row count before deduplication. Rows with a null id are dropped.
    ``target_path`` must differ from the path that ``curated`` is read from.
    """
    orders_with_id = curated.where(F.col("order_id").isNotNull())
    ranked = windows.apply_group_windows(
        orders_with_id,
        detect_hot_keys(orders_with_id, "order_id"),
        [F.desc("pipeline_run_id"), *schemas.CURATED_ORDERS.names],
        place=windows.row_number(),
        copies=windows.group_sum(F.lit(1)),
    )
    schema = schemas.build_schema(schemas.CURATED_ORDERS, copies=schemas.LONG)
    target = Table(curated.sparkSession, target_path, schema)
    target.replace(ranked.where(F.col("place") == 1))
    return target


def fill_unknown_products(
    curated: Table, products: DataFrame, gold: GoldTables
) -> Table:
    """Backfill order attributes from late-arriving products and restate gold to match.

    Only load date partitions with a backfilled order are rewritten. They gain a ``repaired``
    column, which is part of the returned table's schema and reads as null in all other files.
    """
    curated = replace(
        curated, schema=schemas.build_schema(curated.schema, repaired=BooleanType())
    )
    curated.finish_rewrites()
    stored = curated.read()
    is_unknown = F.array(*ATTRIBUTE_COLUMNS) == F.lit(
        [UNKNOWN] * len(ATTRIBUTE_COLUMNS)
    )
    product_master = build_product_master(products).select(
        "product_id", F.struct(*ATTRIBUTE_COLUMNS).alias("master")
    )
    filled_columns = {
        name: F.coalesce(f"master.{name}", name) for name in ATTRIBUTE_COLUMNS
    }
    enriched = (
        join_dimension(stored.where(is_unknown), product_master, "product_id")
        .withColumns({**filled_columns, "repaired": F.col("master").isNotNull()})
        .drop("master")
    )
    enriched = materialize(enriched, "unknown-products")

    repaired = enriched.where("repaired")
    if loads := distinct_values(repaired, "load_date"):
        updated = stored.where(~is_unknown).unionByName(enriched)
        # Write gold first: once silver is rewritten, a retry would find nothing left to restate.
        is_affected = null_safe_isin(
            "order_date", distinct_values(filter_sales(repaired), "order_date")
        )
        publish(updated.where(build_date_filter(curated, gold, is_affected)), gold)
        curated.rewrite_partitions(updated.where(curated.holds(loads)))
    return curated


@scratch_scope()
def replay_date_rejects(
    silver: SilverTables,
    products: DataFrame,
    run_id: str,
    formats: Sequence[str] = RECOVERABLE_FORMATS,
    *,
    gold: GoldTables | None = None,
) -> None:
    """Reprocess orders rejected only for their timestamp format and add them to the curated table.

    Ids that are already curated are skipped, and only the first record per id is kept. The rejected
    table is left unchanged as an audit trail. Corrected timestamps are recorded so that later
    merges and rebuilds recover the same orders. The affected dates are restated in ``gold``.
    """
    date_rejects = (
        silver.rejected.read()
        .where(F.col(REJECTION_REASON_COLUMN) == "INVALID_ORDER_DATE")
        .withColumn("order", F.array(F.from_json("raw_record", _RECORDED_ORDER)))
        .select(F.inline("order"), "load_date", "source_file_name")
    )
    reparsed = date_rejects.withColumns(
        {
            "order_timestamp": F.coalesce(
                *(parse_time(F.trim("order_date"), fmt) for fmt in formats)
            ),
            "clean_status": trim_and_lower("order_status"),
        }
    )
    recovered = get_first_field_valid_records(reparsed).join(
        silver.curated.read(), "order_id", "left_anti"
    )
    recovered = materialize(
        recovered.withColumn("replay_run_id", F.lit(run_id)), "recovered"
    )
    if not recovered.isEmpty():
        silver.amendments.correct(recovered)
        active_products = products.where(silver.amendments.still_counts())
        silver.curated.append(to_curated_rows(recovered, active_products, run_id))
    # Restate all corrections, since an interrupted replay may have updated silver but not gold.
    if gold and (corrections := silver.amendments.corrections()) is not None:
        dates = distinct_values(corrections, utc_day("order_timestamp"))
        restate_dates(silver.curated, gold, dates)
