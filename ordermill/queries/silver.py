"""Bronze to silver: full builds, merges, recovery and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.json_values import read_loosely
from ordermill.functions.text import blank_to_null
from ordermill.jobs import erasure, repairs, upserts
from ordermill.jobs.gold import publish
from ordermill.jobs.silver import (
    build_silver,
    quarantine_bad_loads,
    merge_loads,
    write_silver,
)
from ordermill.operators.joins import union_by_name
from ordermill.operators.parsing import parse_records
from ordermill.operators.rules import REJECTION_REASON_COLUMN
from ordermill.plans.lineage import IngestRun
from ordermill.plans.orders import (
    STRICT_RULES,
    classify_orders,
    build_curated_orders,
    to_rejected_rows,
)
from ordermill.quality.orders import reconcile_order_counts
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    RUN_TIMESTAMP,
    FIRST_RUN_ID,
    ORDER_HISTORY_END,
    SECOND_RUN_ID,
    bronze_orders,
    bronze_products,
    curated_orders,
    read_line_archive,
    is_loaded_by,
)
from ordermill.schemas import BRONZE_ORDERS, CURATED_ORDERS, FEEDS, RAW_ORDERS
from ordermill.session import run_concurrently
from ordermill.sources.exports import export_path
from ordermill.sources.frames import distinct_values
from ordermill.sources.lake import Lake, SilverTables
from ordermill.sources.volume import LoadVolume, by_volume


def _run_silver_build(
    spark: SparkSession, folder: str, silver: SilverTables
) -> SilverTables:
    source_paths = export_path(folder, "bronze_orders"), export_path(
        folder, "bronze_products"
    )
    return build_silver(
        spark, *source_paths, silver.curated.path, silver.rejected.path, FIRST_RUN_ID
    )


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build both silver tables and return the curated orders."""
    return _run_silver_build(spark, folder, Lake.scratch(spark).silver).curated.read()


BRONZE_TO_SILVER_SQL = f"WITH {sql.SILVER_CTES} FROM curated"


def bronze_to_silver_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Write each invalid bronze order as JSON with its first rejection reason and lineage."""
    rejected_table = Lake.scratch(spark).silver.rejected
    rejected_table.replace(
        to_rejected_rows(classify_orders(bronze_orders(spark, folder)), FIRST_RUN_ID)
    )
    return rejected_table.read()


BRONZE_TO_SILVER_REJECTED_SQL = f"WITH {sql.ORDER_CTES} FROM rejected"


def restart_silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun a build that wrote only the curated table, then reconcile row counts with bronze."""
    orders = bronze_orders(spark, folder)
    silver = Lake.scratch(spark).silver
    first_attempt = build_curated_orders(
        orders, bronze_products(spark, folder), FIRST_RUN_ID
    )
    silver.curated.replace(first_attempt, LoadVolume.of(orders).layout)
    return reconcile_order_counts(orders, _run_silver_build(spark, folder, silver))


RESTART_SILVER_BUILD_SQL = f"""WITH {sql.SILVER_CTES}
SELECT o.load_date, count(*) AS bronze_rows, count(*) - count(rejection_reason) AS curated_rows,
       count(rejection_reason) AS rejected_rows,
       count(*) FILTER (rejection_reason = 'DUPLICATE_ORDER_ID') AS duplicate_rows,
       count(*) FILTER (rejection_reason IS NULL AND coalesce(product_name, 'UNKNOWN') = 'UNKNOWN')
           AS unknown_rows
FROM classified AS o LEFT JOIN master USING (product_id) GROUP BY o.load_date"""


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from historical loads, merge the new loads and return the curated orders."""
    orders = bronze_orders(spark, folder)
    products = bronze_products(spark, folder)
    silver = Lake.scratch(spark).silver
    is_historical = is_loaded_by(ORDER_HISTORY_END)
    write_silver(orders.where(is_historical), products, silver, FIRST_RUN_ID)
    new_load_dates = distinct_values(orders.where(~is_historical), "load_date")
    merge_loads(orders, products, silver, new_load_dates, SECOND_RUN_ID)
    return silver.curated.read()


SILVER_INCREMENTAL_MERGE_SQL = f"""WITH {sql.SILVER_CTES}
SELECT * REPLACE (if(load_date > '{ORDER_HISTORY_END}', 'run_b', 'run_a') AS pipeline_run_id)
FROM curated"""


def silver_from_loose_types(spark: SparkSession, folder: str) -> DataFrame:
    """Build curated orders from raw lines, accepting fractional and numeric-string measures."""
    run = IngestRun(FIRST_RUN_ID, clock=RUN_TIMESTAMP)
    orders, products = (
        run.stamp(
            parse_records(read_line_archive(spark, folder, feed), schema, read_loosely)
        )
        for feed, schema in FEEDS.items()
    )
    return build_curated_orders(orders, products, FIRST_RUN_ID)


_LOOSE_ORDERS = sql.loose_orders_cte(r"-?\d+(\.\d+)?")
SILVER_FROM_LOOSE_TYPES_SQL = f"""WITH {sql.INGEST_CTES}, {_LOOSE_ORDERS},
{sql.silver_ctes("loose_orders", "ingested_products")}
FROM curated"""


def classify_with_custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bronze order with its first failed rule under the strict rule set."""
    classified = classify_orders(bronze_orders(spark, folder), STRICT_RULES)
    return classified.select(
        *RAW_ORDERS.names, "source_file_name", "load_date", REJECTION_REASON_COLUMN
    )


CLASSIFY_WITH_CUSTOM_RULES_SQL = f"""WITH {sql.ORDER_CTES}
SELECT {sql.ORDER_FIELDS}, source_file_name, load_date, {sql.STRICT_REJECTION_REASON} AS rejection_reason
FROM classified"""


def load_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, quarantine loads with a high rejection rate and return each load's result."""
    lake = Lake.scratch(spark)
    quarantine_table = lake.table("silver", "orders_held", CURATED_ORDERS)
    orders = bronze_orders(spark, folder)
    products = bronze_products(spark, folder)
    return quarantine_bad_loads(
        orders, products, lake.silver, quarantine_table, FIRST_RUN_ID
    )


LOAD_QUALITY_GATE_SQL = f"""WITH {sql.ORDER_CTES},
reasons AS (SELECT load_date, rejection_reason, count(*) AS n FROM classified GROUP BY ALL)
SELECT load_date, sum(n)::BIGINT AS bronze_rows,
       sum(if(rejection_reason IS NULL, 0, n))::BIGINT AS rejected_rows,
       rejected_rows / bronze_rows AS rejected_share,
       any_value(rejection_reason ORDER BY n DESC, rejection_reason) AS top_reason,
       rejected_share <= 0.25 AS passed,
       if(passed, bronze_rows - rejected_rows, 0) AS published_rows
FROM reasons GROUP BY load_date"""


def silver_repair_reruns(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate curated orders caused by reruns of an append-mode job."""
    target_path = Lake.scratch(spark).silver.curated.path
    return repairs.deduplicate_reruns(curated_orders(spark, folder), target_path).read()


SILVER_REPAIR_RERUNS_SQL = f"""
SELECT * REPLACE ({sql.to_utc("order_timestamp")}), count(*) OVER (PARTITION BY order_id) AS copies
FROM curated_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY pipeline_run_id DESC, {sql.asc_nulls_first(", ".join(CURATED_ORDERS.names))}
) = 1"""


def backfill_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill orders whose product is now in the product master, and restate gold to match."""
    lake = Lake.scratch(spark)
    curated = curated_orders(spark, folder)
    table = lake.silver.curated
    run_concurrently(
        spark, lambda: table.replace(curated), lambda: publish(curated, lake.gold)
    )
    updated = repairs.fill_unknown_products(
        table, bronze_products(spark, folder), lake.gold
    )
    return updated.read().fillna({"repaired": False})


BACKFILL_UNKNOWN_PRODUCTS_SQL = f"""WITH {sql.PRODUCT_CTES}
SELECT o.* REPLACE (coalesce(m.product_name, o.product_name) AS product_name,
                    coalesce(m.category, o.category) AS category,
                    coalesce(m.brand, o.brand) AS brand, {sql.to_utc("order_timestamp")}),
       m.product_id IS NOT NULL AS repaired
FROM curated_orders AS o
LEFT JOIN master AS m ON m.product_id = CASE
    WHEN o.product_name = 'UNKNOWN' AND o.category = 'UNKNOWN' AND o.brand = 'UNKNOWN'
    THEN o.product_id END"""


def replay_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replay orders rejected only for their date format and return the recovered orders."""
    silver = _run_silver_build(spark, folder, Lake.scratch(spark).silver)
    repairs.replay_date_rejects(silver, bronze_products(spark, folder), SECOND_RUN_ID)
    return silver.curated.read().where(F.col("pipeline_run_id") == SECOND_RUN_ID)


_RECOVERED_TIMES = ", ".join(
    sql.parse_timestamp_strict("trim(order_date, ' ')", timestamp_format)
    for timestamp_format in (
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%d/%m/%Y %H:%M:%S",
        "%Y-%m-%d",
    )
)

REPLAY_REJECTED_ORDERS_SQL = f"""WITH {sql.SILVER_CTES},
reread AS (
    SELECT * REPLACE (coalesce({_RECOVERED_TIMES}) AS order_timestamp)
    FROM classified WHERE rejection_reason = 'INVALID_ORDER_DATE'
),
recovered AS (
    FROM reread ANTI JOIN curated USING (order_id)
    WHERE order_timestamp IS NOT NULL AND quantity > 0 AND unit_price > 0
      AND coalesce(clean_status, 'pending') IN ('completed', 'pending', 'cancelled')
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {sql.asc_nulls_first(f"load_date, source_file_name, {sql.ORDER_FIELDS}")}
    ) = 1
)
SELECT * REPLACE ('run_b' AS pipeline_run_id) FROM ({sql.select_as_curated("recovered")})"""


def order_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert historical loads and then new loads, keeping each order's latest valid version."""
    state_table = upserts.order_state_table(
        spark, Lake.scratch(spark).path("silver", "order_state")
    )
    orders = bronze_orders(spark, folder)
    is_historical = is_loaded_by(ORDER_HISTORY_END)
    upserts.merge_orders(state_table, orders.where(is_historical))
    upserts.merge_orders(state_table, orders.where(~is_historical))
    return upserts.current_orders(state_table)


ORDER_STATE_UPSERT_SQL = f"""WITH {sql.ORDER_CTES}
SELECT order_id, customer_id, product_id, order_timestamp, quantity, unit_price,
       quantity * unit_price AS order_amount, clean_status AS order_status, load_date,
       first_value(clean_status) OVER (PARTITION BY order_id ORDER BY arrival_no) AS first_status,
       count(*) OVER (PARTITION BY order_id) AS versions
FROM sound QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY order_id)"""


_RETAINED_AFTER = "2026-02-14"


def erase_customers(
    spark: SparkSession, folder: str, cutoff_load_date: str = _RETAINED_AFTER
) -> DataFrame:
    """Erase customers with no orders loaded after the cutoff; return counts per table and load."""
    lake = Lake.scratch(spark)
    bronze = lake.table("bronze", "orders", BRONZE_ORDERS)
    silver = lake.silver
    orders = bronze_orders(spark, folder)
    run_concurrently(
        spark,
        lambda: bronze.append(orders, by_volume),
        lambda: _run_silver_build(spark, folder, silver),
    )
    erasure.erase_customers(
        erasure.find_inactive_customers(bronze.read(), cutoff_load_date), bronze, silver
    )

    parsed_record = F.inline(F.array(F.from_json("raw_record", RAW_ORDERS)))
    tables = {
        "bronze": bronze.read(),
        "curated": silver.curated.read(),
        "rejected": silver.rejected.read().select(parsed_record, "load_date"),
    }
    columns = "load_date", "customer_id", "quantity"
    tagged_dfs = (
        tables[name].select(F.lit(name).alias("stored_table"), *columns)
        for name in tables
    )
    is_erased = F.col("customer_id") == erasure.ERASED
    return (
        union_by_name(*tagged_dfs)
        .groupBy("stored_table", "load_date")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(is_erased).alias("erased_rows"),
            F.count_distinct(F.when(~is_erased, blank_to_null("customer_id"))).alias(
                "customer_ids"
            ),
            F.zeroifnull(F.sum("quantity")).alias("quantity_sum"),
        )
    )


ERASE_CUSTOMERS_SQL = f"""WITH {sql.ORDER_CTES},
judged AS (
    SELECT *, customer_id IS NOT NULL AND (customer_id = 'ERASED' OR NOT bool_or(
        coalesce(load_date > '{_RETAINED_AFTER}', false)
    ) OVER (PARTITION BY lower(trim(customer_id, ' ')))) AS is_erased
    FROM classified
),
placed AS (
    SELECT *,
           unnest(['bronze', if(rejection_reason IS NULL, 'curated', 'rejected')]) AS stored_table
    FROM judged
)
SELECT stored_table, load_date, count(*) AS stored_rows, count(*) FILTER (is_erased) AS erased_rows,
       count(DISTINCT customer_id) FILTER (NOT is_erased) AS customer_ids,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM placed GROUP BY ALL"""
