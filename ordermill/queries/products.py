"""Product catalog queries: master data, version history and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import upserts
from ordermill.plans import products
from ordermill.plans.orders import derive_measures, get_valid_first_arrivals
from ordermill.queries import sql_steps as sql
from ordermill.queries.common import (
    PRODUCT_HISTORY_END,
    bronze_orders,
    bronze_products,
    is_loaded_by,
)
from ordermill.sources.lake import Lake


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product master from the earliest complete record for each product ID."""
    return products.build_product_master(bronze_products(spark, folder))


PRODUCT_MASTER_SQL = f"WITH {sql.PRODUCT_CTES} FROM master"


def product_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the early product loads, upsert the rest, and return each product's merge outcome."""
    state_table = upserts.product_state_table(
        spark, Lake.scratch(spark).path("silver", "product_state")
    )
    products_df = bronze_products(spark, folder)
    is_early = is_loaded_by(PRODUCT_HISTORY_END)
    upserts.merge_products(state_table, products_df.where(is_early))
    return upserts.merge_products_with_outcome(
        state_table, products_df.where(~is_early)
    )


PRODUCT_MASTER_UPSERT_SQL = f"""WITH {sql.PRODUCT_CTES},
compared AS (
    SELECT *, arg_max([product_name, category, brand], arrival_no)
               FILTER (coalesce(load_date, '') <= '{PRODUCT_HISTORY_END}') OVER versions AS before
    FROM complete WINDOW versions AS (PARTITION BY product_id)
    QUALIFY arrival_no = max(arrival_no) OVER versions
)
SELECT {sql.PRODUCT_FIELDS}, load_date,
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN before = [product_name, category, brand] THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM compared"""


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 product history, with validity ranges based on load date."""
    return products.build_product_history(bronze_products(spark, folder))


PRODUCT_HISTORY_SQL = f"""WITH {sql.PRODUCT_CTES},
starts AS (
    FROM complete
    QUALIFY [product_name, category, brand] IS DISTINCT FROM
        lag([product_name, category, brand]) OVER (PARTITION BY product_id ORDER BY arrival_no)
)
SELECT product_id, (row_number() OVER versions)::INTEGER AS version_no, product_name, category,
       brand, load_date AS valid_from, lead(load_date) OVER versions AS valid_to,
       lead(arrival_no) OVER versions IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY product_id ORDER BY arrival_no)"""


def orders_with_product_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid order to the latest product version as of its order date."""
    valid_orders = derive_measures(
        get_valid_first_arrivals(bronze_orders(spark, folder))
    )
    orders = valid_orders.select("order_id", "product_id", "order_date", "order_amount")
    return products.enrich_orders_as_of(orders, bronze_products(spark, folder))


ORDERS_WITH_PRODUCT_AS_OF_SQL = f"""WITH {sql.SILVER_CTES}
SELECT order_id, o.product_id, order_date, order_amount,
       coalesce(p.product_name, 'UNKNOWN') AS product_name,
       coalesce(p.category, 'UNKNOWN') AS category, coalesce(p.brand, 'UNKNOWN') AS brand,
       p.load_date AS product_load_date, p.product_id IS NOT NULL AS matched
FROM curated AS o LEFT JOIN complete AS p
  ON o.product_id = p.product_id AND coalesce(p.load_date, '') <= o.order_date::VARCHAR
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.arrival_no DESC) = 1"""


def dropped_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records excluded from the product master, each with its drop reason."""
    dropped_df = products.get_dropped_products(bronze_products(spark, folder))
    table = Lake.scratch(spark).table("silver", "rejected_products", dropped_df.schema)
    table.replace(dropped_df)
    return table.read()


DROPPED_PRODUCTS_SQL = f"""WITH {sql.PRODUCT_CTES}
SELECT {sql.PRODUCT_FIELDS}, source_file_name, load_date,
       CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'NULL_PRODUCT_ID'
            WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'NULL_PRODUCT_NAME'
            WHEN coalesce(trim(category, ' '), '') = '' THEN 'NULL_CATEGORY'
            WHEN coalesce(trim(brand, ' '), '') = '' THEN 'NULL_BRAND' END AS drop_reason
FROM bronze_products WHERE drop_reason IS NOT NULL
UNION ALL
SELECT product_id, c.product_name, c.category, c.brand, c.source_file_name, c.load_date,
       if([c.product_name, c.category, c.brand] = [m.product_name, m.category, m.brand],
          'SAME_AS_MASTER', 'CHANGE_IGNORED')
FROM complete AS c JOIN master AS m USING (product_id) WHERE arrival_no > 1"""


def duplicate_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group product IDs that are duplicate listings of the same product."""
    return products.find_duplicate_product_groups(bronze_products(spark, folder))


DUPLICATE_PRODUCT_GROUPS_SQL = f"""WITH RECURSIVE {sql.PRODUCT_CTES},
listings AS (
    SELECT DISTINCT product_id, [lower(trim(product_name, ' ')), lower(trim(brand, ' '))] AS listing
    FROM complete
),
reach(product_id, other) AS (
    SELECT product_id, product_id FROM listings
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN listings AS a ON a.product_id = reach.other JOIN listings AS b USING (listing)
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id"""
