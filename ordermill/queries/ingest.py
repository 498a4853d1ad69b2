"""Raw-to-bronze ingestion and bronze table maintenance queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.numbers import INT_MAX, INT_MIN
from ordermill.jobs.compaction import compact, get_partition_file_stats
from ordermill.jobs.end_to_end import ingest_lake
from ordermill.jobs.ingest import ingest_files, ingest_new_files, source_fields
from ordermill.plans.lineage import IngestRun
from ordermill.quality.feeds import describe_fields, extract_undeclared_values
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    RUN_TIMESTAMP,
    DELIVERED_HISTORY_END,
    FIRST_RUN_ID,
    SECOND_RUN_ID,
    bronze_orders,
    stage_raw_files,
    stage_raw_files_in_batches,
    union_feed_reports,
)
from ordermill.schemas import BRONZE_ORDERS
from ordermill.sources.lake import Lake, bronze_table
from ordermill.sources.table import Table
from ordermill.sources.workspace import materialize


def _ingest_one_feed(
    spark: SparkSession, folder: str, feed: str, run: IngestRun
) -> DataFrame:
    lake = stage_raw_files(Lake.scratch(spark), folder, [feed])
    ingest_files(lake.path("raw", feed), lake.bronze(feed), run)
    return lake.bronze(feed).read().drop("source_file_uri")


def _count_bronze_rows(lake: Lake, *keys: str) -> DataFrame:
    bronze_df = union_feed_reports(lambda feed: lake.bronze(feed).read().select(*keys))
    return bronze_df.groupBy("feed", *keys).agg(F.count("*").alias("bronze_rows"))


def _create_empty_bronze_orders(spark: SparkSession) -> Table:
    return Lake.scratch(spark).table("bronze", "orders", BRONZE_ORDERS)


def raw_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both raw feeds with lineage metadata and return bronze orders."""
    lake = stage_raw_files(Lake.scratch(spark), folder)
    ingest_lake(lake, FIRST_RUN_ID, load_date_mode="FROM_PATH", clock=RUN_TIMESTAMP)
    return lake.bronze("orders").read().drop("source_file_uri")


RAW_TO_BRONZE_SQL = f"WITH {sql.INGEST_CTES} FROM ingested_orders"


def raw_to_bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw product files and return bronze products."""
    return _ingest_one_feed(
        spark, folder, "products", IngestRun(FIRST_RUN_ID, clock=RUN_TIMESTAMP)
    )


RAW_TO_BRONZE_PRODUCTS_SQL = f"WITH {sql.INGEST_CTES} FROM ingested_products"


def ingest_static_load_date(
    spark: SparkSession, folder: str, load_date: str = "2026-04-01"
) -> DataFrame:
    """Ingest the order files under a load date that the caller names, as for a manual reload."""
    run = IngestRun(FIRST_RUN_ID, "STATIC", load_date, RUN_TIMESTAMP)
    return _ingest_one_feed(spark, folder, "orders", run).drop("corrupt_record")


INGEST_STATIC_LOAD_DATE_SQL = f"""WITH {sql.INGEST_CTES}
SELECT * EXCLUDE (corrupt_record) REPLACE ('2026-04-01' AS load_date) FROM ingested_orders"""


def ingest_current_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both feeds with the run date as the load date, starting one second before midnight."""
    lake = stage_raw_files(Lake.scratch(spark), folder)
    run_timestamp = datetime(2026, 3, 29, 23, 59, 59, tzinfo=UTC)
    ingest_lake(lake, FIRST_RUN_ID, load_date_mode="CURRENT_DATE", clock=run_timestamp)
    return _count_bronze_rows(
        lake, "source_file_name", "load_date", "ingestion_timestamp"
    )


INGEST_CURRENT_LOAD_DATE_SQL = f"""WITH {sql.LINES_CTES}
SELECT feed, source_file_name, '2026-03-29' AS load_date,
       TIMESTAMP '2026-03-29 23:59:59' AS ingestion_timestamp, count(*) AS bronze_rows
FROM lines GROUP BY feed, source_file_name"""


def ingest_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order files with schema inference and describe the inferred fields."""
    lake = stage_raw_files(Lake.scratch(spark), folder, ["orders"])
    schemaless_table = bronze_table(spark, lake.path("bronze", "orders"), StructType())
    ingest_files(
        lake.path("raw", "orders"),
        schemaless_table,
        IngestRun(FIRST_RUN_ID),
        infer=True,
    )
    bronze = schemaless_table.as_stored()
    return describe_fields(bronze.read(), source_fields(bronze))


INGEST_INFERRED_SCHEMA_SQL = f"""WITH {sql.LINES_CTES},
fields AS (
    SELECT key AS field_name, nullif(type, 'NULL') AS kind,
           kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL AS is_long
    FROM lines, json_each(doc) WHERE feed = 'orders'
)
SELECT field_name,
       CASE WHEN count(kind) = 0 THEN 'string'
            WHEN count_if(is_long) = count(kind) THEN 'bigint'
            WHEN bool_and(kind {sql.IS_NUMBER}) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS field_type,
       count(kind) AS filled_rows
FROM fields GROUP BY field_name"""


def ingest_evolving_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest two batches with schema evolution and return the values of undeclared fields."""
    lake = Lake.scratch(spark)
    for batch_no in stage_raw_files_in_batches(lake, folder, DELIVERED_HISTORY_END):
        ingest_lake(
            lake, (FIRST_RUN_ID, SECOND_RUN_ID)[batch_no - 1], only_new=True, infer=True
        )
    return union_feed_reports(lambda feed: extract_undeclared_values(lake.bronze(feed)))


INGEST_EVOLVING_FEEDS_SQL = f"""WITH RECURSIVE {sql.LINES_CTES},
members(line, shape, field_path, value) AS (
    SELECT {{'feed': feed, 'record_id': doc ->> if(feed = 'orders', 'order_id', 'product_id'),
            'source_file_name': source_file_name, 'load_date': load_date,
            'run': if(load_date > '{DELIVERED_HISTORY_END}', 'run_b', 'run_a')}},
           [key], key, value
    FROM lines, json_each(doc)
    WHERE NOT list_contains(
        string_split(if(feed = 'orders', '{sql.ORDER_FIELDS}', '{sql.PRODUCT_FIELDS}'), ', '), key)
    UNION ALL
    SELECT line, list_append(shape, if(json_type(m.value) = 'ARRAY', '[]', e.key)),
           field_path || '.' || if(json_type(m.value) = 'ARRAY',
                                   (try_cast(e.key AS BIGINT) + 1)::VARCHAR, e.key), e.value
    FROM (FROM members WHERE json_type(value) IN ('ARRAY', 'OBJECT')) AS m, json_each(m.value) AS e
),
typed AS (
    SELECT *, if(json_type(value) {sql.IS_NUMBER}, 'NUMBER', json_type(value)) AS kind,
           count(DISTINCT kind) OVER (PARTITION BY line.feed, line.run, shape) > 1 AS is_mixed
    FROM members WHERE json_type(value) <> 'NULL'
),
mixed AS (SELECT DISTINCT line.feed, line.run, shape FROM typed WHERE is_mixed)
SELECT line.feed, line.record_id, field_path,
       CASE WHEN is_mixed OR kind <> 'NUMBER' THEN value ->> '$' END AS text_value,
       CASE WHEN text_value IS NULL THEN try_cast(value AS DOUBLE) END AS number_value,
       line.source_file_name, line.load_date, line.run AS pipeline_run_id
FROM typed AS t
WHERE (is_mixed OR kind NOT IN ('ARRAY', 'OBJECT')) AND NOT EXISTS (
    FROM mixed AS m WHERE m.feed = t.line.feed AND m.run = t.line.run
     AND len(m.shape) < len(t.shape) AND m.shape = t.shape[:len(m.shape)])"""


def restart_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Restart a partial, orders-only ingest twice and return the bronze row count per file."""
    lake = stage_raw_files(Lake.scratch(spark), folder)
    ingest_new_files(
        lake.path("raw", "orders"), lake.bronze("orders"), IngestRun("first_attempt")
    )
    for run_id in ("restart", "nothing_new"):
        ingest_lake(lake, run_id, only_new=True)
    return _count_bronze_rows(lake, "load_date", "source_file_name")


RESTART_BRONZE_INGEST_SQL = f"""WITH {sql.LINES_CTES}
SELECT feed, load_date, source_file_name, count(*) AS bronze_rows FROM lines GROUP BY ALL"""


def read_bronze_loads(
    spark: SparkSession,
    folder: str,
    first_load: str = "2026-02-15",
    last_load: str = "2026-02-21",
) -> DataFrame:
    """Write bronze orders partitioned by load date and read a date range with partition pruning."""
    bronze = _create_empty_bronze_orders(spark)
    bronze.append(bronze_orders(spark, folder))
    return bronze.read_range(first_load, last_load)


READ_BRONZE_LOADS_SQL = f"""
SELECT * REPLACE ({sql.to_utc("ingestion_timestamp")}) FROM bronze_orders
WHERE load_date BETWEEN '2026-02-15' AND '2026-02-21'"""


def bronze_compaction(
    spark: SparkSession, folder: str, num_appends: int = 3
) -> DataFrame:
    """Compact a bronze table written in several appends and return per-partition statistics."""
    bronze = _create_empty_bronze_orders(spark)
    orders = bronze_orders(spark, folder)
    hash_bucket = F.width_bucket(
        F.hash(*orders.columns), F.lit(INT_MIN), F.lit(INT_MAX + 1), num_appends
    )
    for bucket_no in range(1, num_appends + 1):
        bronze.append(orders.where(hash_bucket == bucket_no))
    before = materialize(
        get_partition_file_stats(bronze).withColumnRenamed("files", "files_before"),
        "files",
    )
    compact(bronze)
    after = get_partition_file_stats(bronze).withColumnRenamed("files", "files_after")
    aggregations = {
        "bronze_rows": F.count("*"),
        "order_ids": F.count_distinct("order_id"),
        "run_ids": F.count_distinct("pipeline_run_id"),
        "quantity_sum": F.zeroifnull(F.sum("quantity")),
    }
    report = (
        bronze.read()
        .groupBy("load_date")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    for file_stats in (before, after):
        file_stats = file_stats.withColumnRenamed("load_date", "folder")
        report = report.join(file_stats, F.expr("load_date <=> folder")).drop(
            "folder", "bytes"
        )
    return report
