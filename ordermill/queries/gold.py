"""Silver-to-gold queries, end-to-end pipeline runs, and SQL over the gold tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import null_safe_isin
from ordermill.jobs.checkouts import REJECTED_LINES, publish_checkouts
from ordermill.jobs.end_to_end import catch_up, rebuild_lake, refresh_lake, retract_runs
from ordermill.jobs.gold import (
    backfill,
    publish,
    refresh_net_sales,
    restate_affected_dates,
)
from ordermill.jobs.star import Star, publish_loads
from ordermill.operators.joins import union_by_name
from ordermill.plans.checkouts import flatten_checkouts, sales_by_coupon
from ordermill.plans.sales import gold_rows
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    RUN_TIMESTAMP,
    CURATED_HISTORY_END,
    DELIVERED_HISTORY_END,
    FIRST_RUN_ID,
    SECOND_RUN_ID,
    bronze_orders,
    bronze_products,
    curated_orders,
    stage_raw_files,
    stage_raw_files_in_batches,
    create_lake_with_bronze,
    is_loaded_by,
    build_scratch_gold,
    scratch_database,
)
from ordermill.reports.products import BEST_SELLER_SHARES_SQL
from ordermill.schemas import CATEGORY_SALES
from ordermill.session import run_concurrently
from ordermill.sources.catalog import query_gold, register_gold
from ordermill.sources.exports import read_export
from ordermill.sources.lake import Lake
from ordermill.sources.workspace import materialize

_IS_EARLY = f"coalesce(load_date <= '{CURATED_HISTORY_END}', true)"


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both gold tables and return daily product sales."""
    return build_scratch_gold(spark, folder).daily_product_sales.read()


SILVER_TO_GOLD_SQL = f"WITH {sql.GOLD_CTES} FROM daily_product_sales"


def silver_to_gold_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Publish order, quantity and sales totals by date and category."""
    table = Lake.scratch(spark).gold.category_sales
    table.replace_partitions(gold_rows(curated_orders(spark, folder), table.schema))
    return table.read()


SILVER_TO_GOLD_CATEGORIES_SQL = f"WITH {sql.GOLD_CTES} FROM category_sales"


def raw_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze, silver and gold jobs on the raw files and return daily product sales."""
    root = stage_raw_files(Lake.scratch(spark), folder).root
    return rebuild_lake(
        spark, root, FIRST_RUN_ID, clock=RUN_TIMESTAMP
    ).gold.daily_product_sales.read()


RAW_TO_GOLD_SQL = f"""WITH {sql.INGEST_CTES},
{sql.silver_ctes("ingested_orders", "ingested_products")}
{sql.SELECT_PRODUCT_SALES} FROM curated GROUP BY ALL"""

_DELIVERY_CUTOFFS = ("2026-03-19", "2026-03-24")


def successive_loads_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on three incremental batches and return category sales after each."""
    lake, snapshots = Lake.scratch(spark), []
    for batch_no in stage_raw_files_in_batches(lake, folder, *_DELIVERY_CUTOFFS):
        refresh_lake(spark, lake.root, f"delivery_{batch_no}")
        sales = lake.gold.category_sales.read().select(
            F.lit(batch_no).alias("round_no"), "*"
        )
        snapshots.append(materialize(sales, "snapshot"))
    return union_by_name(*snapshots)


def _sales_after_batch_sql(
    number: int,
    last_load: str,
    orders: str = "ingested_orders",
    sales_select: str = sql.SELECT_CATEGORY_SALES,
) -> str:
    load_filter = f"WHERE coalesce(load_date, '') <= '{last_load}'"
    ctes = sql.silver_ctes(
        f"(FROM {orders} {load_filter})", f"(FROM ingested_products {load_filter})"
    )
    totals_sql = f"WITH {ctes} {sales_select} FROM curated GROUP BY ALL"
    return f"SELECT {number} AS round_no, * FROM ({totals_sql})"


SUCCESSIVE_LOADS_TO_GOLD_SQL = f"WITH {sql.INGEST_CTES}\n" + "\nUNION ALL ".join(
    _sales_after_batch_sql(batch_no, last_load)
    for batch_no, last_load in enumerate([*_DELIVERY_CUTOFFS, "9999-99-99"], start=1)
)


def inferred_feeds_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on two batches with schema inference.

    Return daily product sales after each batch, read through the catalog.
    """
    lake = Lake.scratch(spark)
    snapshots = []
    table_names = None
    with scratch_database(lake) as database:
        for batch_no in stage_raw_files_in_batches(lake, folder, DELIVERED_HISTORY_END):
            refresh_lake(spark, lake.root, f"delivery_{batch_no}", infer=True)
            table_names = table_names or register_gold(lake.gold, database)
            sales = spark.table(table_names["daily_product_sales"]).select(
                F.lit(batch_no).alias("round_no"),
                *lake.gold.daily_product_sales.schema.names,
            )
            snapshots.append(materialize(sales, "snapshot"))
    return union_by_name(*snapshots)


_INFERRED_ORDERS = sql.loose_orders_cte(r"-?\d+(\.\d+)?([eE][+-]?\d+)?")
INFERRED_FEEDS_TO_GOLD_SQL = (
    f"WITH {sql.INGEST_CTES}, {_INFERRED_ORDERS}\n"
    + "\nUNION ALL ".join(
        _sales_after_batch_sql(
            batch_no, last_load, "loose_orders", sql.SELECT_PRODUCT_SALES
        )
        for batch_no, last_load in enumerate(
            [DELIVERED_HISTORY_END, "9999-99-99"], start=1
        )
    )
)


def _create_lake_with_late_loads(curated: DataFrame) -> Lake:
    """Create a scratch lake with all loads in the curated table but only the early ones in gold."""
    lake = Lake.scratch(curated.sparkSession)
    run_concurrently(
        lake.spark,
        lambda: lake.silver.curated.replace(curated),
        lambda: publish(curated.where(is_loaded_by(CURATED_HISTORY_END)), lake.gold),
    )
    return lake


def gold_restate_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the early loads, then restate the dates affected by late-arriving orders.

    Return category sales before and after the restatement.
    """
    lake = _create_lake_with_late_loads(curated_orders(spark, folder))
    curated, gold = lake.silver.curated, lake.gold
    initial_sales = gold.category_sales.read().select(
        "order_date", "category", "total_sales"
    )
    before = materialize(initial_sales.toDF("day", "label", "sales_before"), "snapshot")
    restated_dates = restate_affected_dates(
        curated, curated.read().where(~is_loaded_by(CURATED_HISTORY_END)), gold
    )
    return (
        gold.category_sales.read()
        .join(before, F.expr("order_date = day AND category <=> label"), "left")
        .drop("day", "label")
        .withColumn("restated", null_safe_isin("order_date", restated_dates))
    )


GOLD_RESTATE_LATE_ORDERS_SQL = f"""WITH {sql.SALES_CTE}
{sql.SELECT_CATEGORY_SALES}, round(sum(order_amount) FILTER ({_IS_EARLY}), 2) AS sales_before,
    order_date IN (SELECT order_date FROM sales WHERE NOT {_IS_EARLY}) AS restated
FROM sales GROUP BY order_date, category"""


def gold_backfill_dates(
    spark: SparkSession,
    folder: str,
    first_date: date = date(2026, 1, 8),
    last_date: date = date(2026, 1, 21),
) -> DataFrame:
    """Publish the early loads, backfill a date range, and return daily product sales."""
    lake = _create_lake_with_late_loads(curated_orders(spark, folder))
    backfill(lake.silver.curated, lake.gold, first_date, last_date)
    return lake.gold.daily_product_sales.read()


GOLD_BACKFILL_DATES_SQL = f"""WITH {sql.SALES_CTE}
{sql.SELECT_PRODUCT_SALES} FROM sales
WHERE {_IS_EARLY} OR order_date BETWEEN DATE '2026-01-08' AND DATE '2026-01-21' GROUP BY ALL"""


def gold_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily category sales from each order's latest version, excluding cancellations."""
    table = Lake.scratch(spark).table("gold", "net_sales", CATEGORY_SALES, "order_date")
    refresh_net_sales(
        bronze_orders(spark, folder), bronze_products(spark, folder), table
    )
    return table.read()


GOLD_NET_SALES_SQL = f"""WITH {sql.SILVER_CTES},
latest AS (FROM sound QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY order_id))
{sql.SELECT_CATEGORY_SALES} FROM ({sql.select_as_curated("latest")})
WHERE order_status IS DISTINCT FROM 'cancelled' GROUP BY ALL"""


def flatten_nested_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten nested checkouts to one row per basket item."""
    return flatten_checkouts(read_export(spark, folder, "nested_orders"))


FLATTEN_NESTED_ORDERS_SQL = """
SELECT order_id, order_date, order_status, n.customer.id AS customer_id,
       n.customer.address.town AS customer_address_town,
       n.customer.address.region AS customer_address_region, place::INTEGER AS entry_no,
       basket[place].product_id AS basket_product_id, basket[place].quantity AS basket_quantity,
       basket[place].unit_price AS basket_unit_price, coupons, load_date
FROM (SELECT *, unnest(if(len(basket) > 0, generate_series(1, len(basket)), [NULL])) AS place
      FROM nested_orders) AS n"""


def nested_orders_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Validate nested checkouts, enrich them with product data, and publish daily category sales."""
    lake = Lake.scratch(spark)
    rejected_table = lake.table("silver", "rejected_lines", REJECTED_LINES)
    checkouts = read_export(spark, folder, "nested_orders")
    products = bronze_products(spark, folder)
    publish_checkouts(checkouts, products, lake.gold.category_sales, rejected_table)
    return lake.gold.category_sales.read()


_CHECKOUT_LINES = f"""
entries AS (
    SELECT order_id, order_date, order_status, n.customer.id AS customer_id, coupons, load_date,
           '' AS source_file_name, 0 AS ingestion_timestamp, unnest(basket, recursive := true)
    FROM (SELECT DISTINCT * FROM nested_orders) AS n
),
{sql.silver_ctes("entries")}"""

NESTED_ORDERS_TO_GOLD_SQL = f"""WITH {_CHECKOUT_LINES}
{sql.SELECT_CATEGORY_SALES} FROM ({sql.select_as_curated("sound")}) GROUP BY ALL"""


def coupon_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate checkout sales by coupon code, including checkouts with no coupon."""
    return sales_by_coupon(read_export(spark, folder, "nested_orders"))


COUPON_SALES_SQL = f"""WITH {_CHECKOUT_LINES}
SELECT coupon, {sql.TOTALS}, total_sales / total_orders AS average_order_value
FROM (SELECT order_id, quantity, quantity * unit_price AS order_amount,
             unnest(if(list_unique(coupons) > 0, list_distinct(coupons), [NULL])) AS coupon
      FROM sound)
GROUP BY coupon"""


def register_gold_tables(
    spark: SparkSession, folder: str, cutoff_date: date = date(2025, 12, 31)
) -> DataFrame:
    """Register the gold tables in the catalog, then publish the dates after the cutoff.

    Return row counts and total quantity by table and date, read through the catalog.
    """
    curated = curated_orders(spark, folder)
    lake = Lake.scratch(spark)
    is_early = F.col("order_date") <= cutoff_date
    aggregations = F.count("*").alias("gold_rows"), F.sum("total_quantity").alias(
        "total_quantity"
    )
    with scratch_database(lake) as database:
        publish(curated.where(is_early), lake.gold)
        table_names = register_gold(lake.gold, database)
        publish(curated.where(~is_early), lake.gold)
        gold_dfs = (
            spark.table(table_names[name]).withColumn("gold_table", F.lit(name))
            for name in table_names
        )
        grouped = union_by_name(*gold_dfs).groupBy("gold_table", "order_date")
        return materialize(grouped.agg(*aggregations), "gold-rows")


REGISTER_GOLD_TABLES_SQL = f"""WITH {sql.GOLD_CTES}
SELECT gold_table, order_date, count(*) AS gold_rows, sum(total_quantity)::BIGINT AS total_quantity
FROM (SELECT 'daily_product_sales' AS gold_table, * FROM daily_product_sales
      UNION ALL BY NAME SELECT 'category_sales' AS gold_table, * FROM category_sales)
GROUP BY ALL"""


def sql_over_gold(
    spark: SparkSession, folder: str, query: str = BEST_SELLER_SHARES_SQL
) -> DataFrame:
    """Run a SQL query on the gold tables, defaulting to the daily best seller per category."""
    return query_gold(build_scratch_gold(spark, folder), query)


SQL_OVER_GOLD_SQL = f"""WITH {sql.GOLD_CTES}
SELECT p.order_date, p.category, product_id, product_name, p.total_sales AS product_sales,
       c.total_sales AS category_total, p.total_sales / nullif(c.total_sales, 0) AS sales_share
FROM daily_product_sales AS p JOIN category_sales AS c
  ON p.order_date = c.order_date AND p.category IS NOT DISTINCT FROM c.category
QUALIFY row_number() OVER (
    PARTITION BY p.order_date, p.category
    ORDER BY p.total_sales DESC, {sql.asc_nulls_first("product_id, product_name")}
) = 1"""


_FAULTY_RUNS = ("run_20260207_01", "run_20260218_01")


def withdraw_ingest_runs(
    spark: SparkSession, folder: str, ingest_runs: tuple[str, ...] = _FAULTY_RUNS
) -> DataFrame:
    """Build silver and gold, roll back ingest runs, and return category sales before and after."""
    lake = create_lake_with_bronze(spark, folder)

    def read_category_totals(suffix: str) -> DataFrame:
        totals = (
            F.col(f"total_{metric}").alias(f"{metric}_{suffix}")
            for metric in ("orders", "quantity", "sales")
        )
        join_key = F.struct("order_date", "category").alias("group")
        return lake.gold.category_sales.read().select(join_key, *totals)

    catch_up(lake, FIRST_RUN_ID)
    before = materialize(read_category_totals("before"), "snapshot")
    retract_runs(lake, ingest_runs, SECOND_RUN_ID)
    return (
        before.join(read_category_totals("after"), "group", "full")
        .select("group.*", "*")
        .drop("group")
    )


def _category_sales_sql(condition: str) -> str:
    sources = (
        f"(FROM bronze_{feed} WHERE {condition})" for feed in ("orders", "products")
    )
    return f"(WITH {sql.silver_ctes(*sources)} {sql.SELECT_CATEGORY_SALES} FROM curated GROUP BY ALL)"


WITHDRAW_INGEST_RUNS_SQL = f"""
SELECT coalesce(b.order_date, a.order_date) AS order_date,
       coalesce(b.category, a.category) AS category,
       b.total_orders AS orders_before, b.total_quantity AS quantity_before,
       b.total_sales AS sales_before, a.total_orders AS orders_after,
       a.total_quantity AS quantity_after, a.total_sales AS sales_after
FROM {_category_sales_sql("true")} AS b
FULL JOIN {_category_sales_sql(f"pipeline_run_id NOT IN {_FAULTY_RUNS}")} AS a
    ON a.order_date = b.order_date AND a.category = b.category"""

_STAR_ATTRIBUTES = """order_date, customer_id, product_id, product_name, category, brand, quantity,
    unit_price, order_amount, order_status, load_date"""


def gold_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load a star schema in two incremental batches and join the facts to their dimensions."""
    curated = curated_orders(spark, folder)
    is_early = is_loaded_by(CURATED_HISTORY_END)
    star = Star.at(spark, Lake.scratch(spark).path("gold", "star"))
    for load_filter in (is_early, ~is_early):
        publish_loads(curated.where(load_filter), star)
    keys = "order_id", "date_key", "customer_key", "product_key"
    return star.joined().selectExpr(*keys, *_STAR_ATTRIBUTES.split(","))


def _dimension_key_sql(attributes: str) -> str:
    is_late = f"bool_and(NOT {_IS_EARLY}) OVER (PARTITION BY {attributes})"
    return f"({is_late}, {', '.join(f'{attr} IS NOT NULL, {attr}' for attr in attributes.split(', '))})"


GOLD_STAR_SCHEMA_SQL = f"""WITH {sql.SALES_CTE},
members AS (
    SELECT *, {_dimension_key_sql("customer_id")} AS buyer, {_dimension_key_sql(sql.PRODUCT_FIELDS)} AS article
    FROM sales
)
SELECT order_id, strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
       dense_rank() OVER (ORDER BY buyer) AS customer_key,
       dense_rank() OVER (ORDER BY article) AS product_key, {_STAR_ATTRIBUTES}
FROM members"""
