"""Data quality audits for the raw feeds and the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators.rules import count_failures
from ordermill.plans.orders import (
    STANDARD_RULES,
    STRICT_RULES,
    classify_orders,
    prepare_for_validation,
    to_rejected_rows,
)
from ordermill.quality import bronze, feeds, orders, sales
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    FIRST_RUN_ID,
    bronze_orders,
    bronze_products,
    curated_orders,
    read_line_archive,
    union_feed_reports,
    build_scratch_gold,
)
from ordermill.schemas import FEEDS, STRING
from ordermill.session import run_concurrently
from ordermill.sources.exports import read_export
from ordermill.sources.lake import Lake

Audit = Callable[[DataFrame, StructType], DataFrame]

_DECLARED = "declared_fields(feed, field_name, expected_type) AS (VALUES {})".format(
    ", ".join(
        str((feed, field.name, field.dataType.simpleString()))
        for feed, schema in FEEDS.items()
        for field in schema
    )
)


def _audit_lines(spark: SparkSession, folder: str, audit: Audit) -> DataFrame:
    return union_feed_reports(
        lambda feed: audit(read_line_archive(spark, folder, feed), FEEDS[feed])
    )


def _audit_bronze(spark: SparkSession, folder: str, audit: Audit) -> DataFrame:
    return union_feed_reports(
        lambda feed: audit(read_export(spark, folder, f"bronze_{feed}"), FEEDS[feed])
    )


def validate_feed_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Cast both feeds to their declared schemas and write the results.

    Return counts of missing, correctly typed, castable and invalid values for each field.
    """
    lake = Lake.scratch(spark)

    def validate(feed: str) -> DataFrame:
        lines = read_line_archive(spark, folder, feed)
        return feeds.validate_feed(lines, FEEDS[feed], lake.path("conformed", feed))

    reports = run_concurrently(spark, *(partial(validate, feed) for feed in FEEDS))
    return union_feed_reports(dict(zip(FEEDS, reports)).get)


VALIDATE_FEED_SCHEMAS_SQL = rf"""WITH {sql.LINES_CTES}, {_DECLARED},
verdicts AS (
    SELECT feed, field_name, expected_type, json_type(doc, field_name) AS kind,
           doc ->> field_name AS text,
           CASE WHEN doc IS NULL THEN NULL
                WHEN text IS NULL THEN 'missing'
                WHEN expected_type = 'string' THEN if(kind = 'VARCHAR', 'fitting', 'castable')
                WHEN expected_type = 'double' AND kind {sql.IS_NUMBER} THEN 'fitting'
                WHEN expected_type = 'double' AND regexp_full_match(text, '-?\d+(\.\d+)?')
                    THEN 'castable'
                WHEN expected_type = 'int' AND regexp_full_match(text, '-?\d+')
                    AND try_cast(text AS INTEGER) IS NOT NULL
                    THEN if(kind = 'VARCHAR', 'castable', 'fitting')
                ELSE 'failing' END AS verdict
    FROM declared_fields LEFT JOIN lines USING (feed)
)
SELECT feed, field_name, expected_type, count(*) FILTER (verdict = 'missing') AS missing_values,
       count(*) FILTER (verdict = 'fitting') AS fitting_values,
       count(*) FILTER (verdict = 'castable') AS castable_values,
       count(*) FILTER (verdict = 'failing') AS failing_values
FROM verdicts GROUP BY ALL"""


def quarantine_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed lines and type mismatches in both feeds, with path and line number."""
    corrupt_lines = _audit_lines(spark, folder, feeds.faulty_lines)
    quarantine = Lake.scratch(spark).table(
        "quarantine", "lines", corrupt_lines.schema, "feed"
    )
    quarantine.replace(corrupt_lines)
    return quarantine.read()


QUARANTINE_CORRUPT_LINES_SQL = f"""WITH {sql.INGEST_CTES}
SELECT feed, file_path, line_no, 'MALFORMED' AS problem, NULL::VARCHAR AS bad_fields, line_text
FROM lines WHERE doc IS NULL
UNION ALL
SELECT 'orders', file_path, line_no, 'WRONG_TYPE', bad_fields, corrupt_record
FROM order_lines WHERE bad_fields <> ''"""


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types in each load, with the date each was first seen."""
    return _audit_lines(spark, folder, feeds.schema_drift)


FEED_SCHEMA_DRIFT_SQL = rf"""WITH {sql.LINES_CTES}, {_DECLARED},
counted AS (
    SELECT feed, load_date, key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN NOT type {sql.IS_NUMBER} THEN lower(type)
                WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
                ELSE 'decimal' END AS json_type,
           count(*) AS line_count
    FROM lines, json_each(doc) GROUP BY ALL
)
SELECT counted.*, expected_type IS NOT NULL AS declared,
       min(load_date) OVER (PARTITION BY feed, field_name, json_type) AS first_load_date
FROM counted LEFT JOIN declared_fields USING (feed, field_name)"""


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's share of lines duplicated from earlier files, and their main source."""
    return union_feed_reports(
        lambda feed: feeds.detect_redeliveries(read_line_archive(spark, folder, feed))
    )


REDELIVERED_FILES_SQL = f"""WITH {sql.LINES_CTES},
traced AS (
    SELECT feed, file_path, first_value(file_path) OVER (
        PARTITION BY feed, line_text ORDER BY {sql.asc_nulls_first("load_date, file_path")}
    ) AS first_path
    FROM lines
),
origins AS (
    SELECT feed, file_path, nullif(first_path, file_path) AS origin, count(*) AS n
    FROM traced GROUP BY ALL
)
SELECT feed, file_path, sum(n)::BIGINT AS line_count,
       sum(if(origin IS NULL, 0, n))::BIGINT AS repeated_lines,
       repeated_lines / line_count AS repeated_share,
       any_value(origin ORDER BY n DESC, origin) AS main_origin
FROM origins GROUP BY feed, file_path"""


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile bronze string columns for null, blank, padded, distinct and most frequent values."""
    return _audit_bronze(spark, folder, bronze.column_profile)


BRONZE_COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{feed}' AS feed, '{field.name}' AS field_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS blank_rows,
       coalesce(sum(n) FILTER (trim(v, ' ') NOT IN ('', v)), 0)::BIGINT AS padded_rows,
       count(v) AS distinct_values, max(length(v))::INTEGER AS max_length,
       any_value(v ORDER BY n DESC, v) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
FROM (SELECT {field.name} AS v, count(*) AS n FROM bronze_{feed} GROUP BY v)"""
    for feed, schema in FEEDS.items()
    for field in schema
    if field.dataType == STRING
)


def file_lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trace bronze rows to their source files and runs, and detect re-ingested files."""
    return _audit_bronze(spark, folder, bronze.file_lineage)


FILE_LINEAGE_AUDIT_SQL = "\nUNION ALL".join(f"""
SELECT '{feed}' AS feed, load_date, source_file_name, count(*) AS bronze_rows,
       count(*) FILTER ({" AND ".join(f"{name} IS NULL" for name in schema.names)}) AS empty_rows,
       max(ingestion_no) AS ingestions, arg_min(pipeline_run_id, ingestion_no) AS first_run_id,
       make_timestamp(epoch_us(min(ingestion_timestamp))) AS first_ingested,
       make_timestamp(epoch_us(max(ingestion_timestamp))) AS last_ingested,
       count(*) FILTER (ingestion_no > 1) AS surplus_rows
FROM (SELECT *, dense_rank() OVER (PARTITION BY load_date, source_file_name
                                   ORDER BY ingestion_timestamp, pipeline_run_id) AS ingestion_no
      FROM bronze_{feed})
GROUP BY load_date, source_file_name""" for feed, schema in FEEDS.items())


def load_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily order load volumes and the length of each gap between loads."""
    return bronze.load_calendar(bronze_orders(spark, folder))


_LOAD_DAY = f"""({sql.parse_timestamp_strict("load_date", "%Y-%m-%d")})::DATE"""

LOAD_CALENDAR_SQL = f"""
WITH dated AS (SELECT {_LOAD_DAY} AS load_day, source_file_name FROM bronze_orders),
calendar AS (
    SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM dated
),
days AS (
    SELECT load_day, count(source_file_name) AS bronze_rows,
           count(DISTINCT source_file_name) AS file_count,
           sum(bronze_rows) OVER (ORDER BY load_day) AS rows_so_far
    FROM calendar LEFT JOIN dated USING (load_day) GROUP BY load_day
)
SELECT load_day, bronze_rows, file_count,
       if(bronze_rows > 0, 0, count(*) OVER (PARTITION BY rows_so_far) - 1)::INTEGER AS gap_days
FROM days"""


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each order rule's total, first and sole failures to show what earlier rules mask."""
    return count_failures(
        prepare_for_validation(bronze_orders(spark, folder)), STANDARD_RULES
    )


_RULES_BROKEN = " + ".join(
    f"if({condition}, 1, 0)" for condition in sql.RULE_CONDITIONS.values()
)

RULE_FAILURE_COUNTS_SQL = f"WITH {sql.ORDER_CTES}" + "\nUNION ALL".join(
    f"""
SELECT {rule_no} AS rule_no, '{code}' AS rejection_reason, count(*) AS failing_rows,
       count(*) FILTER (o.rejection_reason = '{code}') AS rejected_rows,
       count(*) FILTER ({_RULES_BROKEN} = 1) AS only_rows
FROM classified AS o WHERE {condition}"""
    for rule_no, (code, condition) in enumerate(sql.RULE_CONDITIONS.items(), start=1)
)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders the strict rules would newly reject or reject for a different reason."""
    return orders.compute_rule_change_impact(bronze_orders(spark, folder), STRICT_RULES)


RULE_CHANGE_IMPACT_SQL = f"""WITH {sql.ORDER_CTES}
SELECT coalesce(rejection_reason, 'CURATED') AS current_outcome,
       coalesce({sql.STRICT_REJECTION_REASON}, 'CURATED') AS proposed_outcome, count(*) AS order_rows,
       round(sum(if(isfinite(unit_price), quantity * unit_price, 0)), 2) AS total_sales
FROM classified WHERE current_outcome <> proposed_outcome GROUP BY ALL"""


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count status changes in resent orders, which first-arrival deduplication omits from sales."""
    return orders.count_status_changes(bronze_orders(spark, folder))


ORDER_STATUS_CHANGES_SQL = f"""WITH {sql.ORDER_CTES},
changed AS (
    SELECT order_id, quantity * unit_price AS order_amount,
           lag(clean_status) OVER versions AS old_status, clean_status AS new_status
    FROM sound WINDOW versions AS (PARTITION BY order_id ORDER BY arrival_no)
    QUALIFY row_number() OVER versions > 1 AND old_status IS DISTINCT FROM new_status
)
SELECT old_status, new_status, count(*) AS changes, count(DISTINCT order_id) AS total_orders,
       {sql.TOTAL_SALES}
FROM changed GROUP BY ALL"""


def duplicate_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rank duplicate orders by arrival and list the fields that differ from the first record."""
    return orders.audit_duplicates(bronze_orders(spark, folder))


_CHANGED_FIELDS = ", ".join(
    f"if({name} IS DISTINCT FROM first_value({name}) OVER arrivals, '{name}', NULL)"
    for name in sql.ORDER_FIELDS.split(", ")
)

DUPLICATE_ORDER_AUDIT_SQL = f"""WITH {sql.ORDER_CTES}
SELECT order_id, arrival_no, load_date, source_file_name,
       concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM prepared WHERE order_id IS NOT NULL
WINDOW arrivals AS (PARTITION BY order_id ORDER BY arrival_no)
QUALIFY count(*) OVER (PARTITION BY order_id) > 1"""


def lost_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders missing from sales because a valid correction was rejected as a duplicate."""
    return orders.find_lost_corrections(bronze_orders(spark, folder))


LOST_CORRECTIONS_SQL = f"""WITH {sql.ORDER_CTES}
SELECT order_id, bad.rejection_reason AS first_reason, bad.load_date AS first_load_date,
       sound.load_date AS corrected_load_date, sound.order_timestamp::DATE AS order_date,
       sound.quantity * sound.unit_price AS lost_amount
FROM classified AS bad JOIN sound USING (order_id)
WHERE bad.arrival_no = 1 AND bad.rejection_reason IS NOT NULL
QUALIFY sound.arrival_no = min(sound.arrival_no) OVER (PARTITION BY order_id)"""


def unknown_product_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Report product IDs with no match in the master, with the affected sales and likely cause."""
    products = bronze_products(spark, folder)
    return orders.diagnose_unknown_products(bronze_orders(spark, folder), products)


UNKNOWN_PRODUCT_CAUSES_SQL = f"""WITH {sql.SILVER_CTES},
missed AS (
    SELECT product_id, count(*) AS total_orders, {sql.TOTAL_SALES},
           min(order_date) AS first_order_date
    FROM curated ANTI JOIN master USING (product_id) GROUP BY product_id
),
suggested AS (
    SELECT *, (SELECT min(m.product_id) FROM master AS m
               WHERE lower(trim(m.product_id, ' ')) = lower(trim(missed.product_id, ' '))
              ) AS suggested_id
    FROM missed
)
SELECT product_id,
       CASE WHEN product_id IN (SELECT product_id FROM bronze_products) THEN 'INCOMPLETE'
            WHEN suggested_id IS NOT NULL THEN 'SPELLING' ELSE 'NOT_LISTED' END AS cause,
       suggested_id, total_orders, total_sales, first_order_date
FROM suggested"""


def sample_rejected_orders(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 20 rejected orders per reason, reproducibly for a given seed."""
    rejected_df = to_rejected_rows(
        classify_orders(bronze_orders(spark, folder)), FIRST_RUN_ID
    )
    return orders.sample_rejects(rejected_df, per_reason=20, seed=seed)


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of order arrival lag in days, to show when daily sales stabilize."""
    return sales.compute_arrival_lateness(curated_orders(spark, folder))


ARRIVAL_LATENESS_SQL = f"""WITH {sql.SALES_CTE}
SELECT ({_LOAD_DAY} - order_date)::INTEGER AS days_late, count(*) AS order_rows,
       count(DISTINCT order_date) AS order_dates, {sql.TOTAL_SALES},
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS arrived_share
FROM sales WHERE days_late IS NOT NULL GROUP BY days_late"""


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both gold tables and reconcile their daily totals against curated orders."""
    return sales.reconcile_gold(
        curated_orders(spark, folder), build_scratch_gold(spark, folder)
    )


GOLD_RECONCILIATION_SQL = f"""WITH {sql.GOLD_CTES},
every_row AS (SELECT order_date, count(*) AS n FROM curated_orders GROUP BY ALL),
s AS (
    SELECT order_date, count(*) AS n, count(DISTINCT order_id) AS ids, sum(quantity) AS units,
           sum(order_amount) AS amount
    FROM sales GROUP BY ALL
),
p AS (SELECT order_date, sum(total_quantity) AS units, sum(total_sales) AS amount
      FROM daily_product_sales GROUP BY ALL),
c AS (SELECT order_date, sum(total_quantity) AS units, sum(total_sales) AS amount
      FROM category_sales GROUP BY ALL)
SELECT order_date, every_row.n AS curated_rows, every_row.n - coalesce(s.n, 0) AS dropped_rows,
       coalesce(s.n - s.ids, 0) AS repeated_rows, coalesce(s.units, 0)::BIGINT AS silver_quantity,
       coalesce(p.units, 0)::BIGINT AS product_quantity,
       coalesce(c.units, 0)::BIGINT AS category_quantity,
       round(coalesce(s.amount, 0), 2) AS silver_sales,
       round(coalesce(p.amount, 0), 2) AS product_sales,
       round(coalesce(c.amount, 0), 2) AS category_sales
FROM every_row LEFT JOIN s USING (order_date) LEFT JOIN p USING (order_date)
     LEFT JOIN c USING (order_date)"""


def late_product_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find products reported as unknown because they sold before appearing in the product feed."""
    return sales.find_late_arriving_products(
        curated_orders(spark, folder), bronze_products(spark, folder)
    )


LATE_PRODUCT_LISTINGS_SQL = f"""WITH {sql.SALES_CTE}, {sql.PRODUCT_CTES}
SELECT product_id, listed_on, (listed_on - min(order_date))::INTEGER AS days_unlisted,
       count(*) AS order_rows, {sql.TOTAL_SALES}
FROM sales JOIN (SELECT product_id, {_LOAD_DAY} AS listed_on FROM master) USING (product_id)
WHERE order_date < listed_on GROUP BY product_id, listed_on"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find curated orders whose unit price is an outlier relative to the product's median."""
    return sales.find_price_outliers(curated_orders(spark, folder))


PRICE_OUTLIERS_SQL = """
WITH priced AS (
    FROM curated_orders WHERE product_id IS NOT NULL AND unit_price > 0 AND isfinite(unit_price)
),
medians AS (
    SELECT product_id, list_sort(list(unit_price)) AS prices, count(*) AS n,
           (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS median_price
    FROM priced GROUP BY product_id HAVING n >= 5
)
SELECT order_id, product_id, order_date, unit_price, median_price,
       unit_price / median_price AS price_ratio
FROM priced JOIN medians USING (product_id)
WHERE unit_price > median_price * 10 OR unit_price < median_price / 10"""
