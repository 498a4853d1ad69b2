"""Erase customer ids from stored orders. No row is dropped or revalidated; sales are unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import trim_and_lower, is_filled
from ordermill.operators.joins import join_dimension
from ordermill.sources.frames import distinct_values
from ordermill.sources.lake import SilverTables
from ordermill.sources.table import Table
from ordermill.sources.workspace import cached

ERASED = "ERASED"

# Columns that store an order as raw JSON, and a regex for the customer id in it, even if truncated.
_RAW_RECORD_COLUMNS = ("raw_record", "corrupt_record")
_CUSTOMER_ID_PATTERN = (
    r'("customer_id"\s*:\s*)("(?:[^"\\]++|\\.)*+"?|-?[0-9][0-9.eE+-]*)'
)


def find_inactive_customers(orders: DataFrame, cutoff_date: str) -> DataFrame:
    """Return each ``customer_id`` that has no bronze row with a load date after ``cutoff_date``."""
    normalized_id = trim_and_lower("customer_id").alias("customer_id")
    per_customer = orders.where(is_filled("customer_id")).groupBy(normalized_id)
    latest = per_customer.agg(F.max("load_date").alias("latest"))
    return latest.where(
        F.col("latest").isNull() | (F.col("latest") <= cutoff_date)
    ).drop("latest")


def erase_customers(customers: DataFrame, bronze: Table, silver: SilverTables) -> None:
    """Replace every occurrence of a ``customer_id`` listed in ``customers`` with ``ERASED``.

    Ids are trimmed and matched case-insensitively, including inside raw JSON records. Only loads
    with a match are rewritten. The ids are cached in Spark until the job ends and never written to
    an intermediate table. Rerun the job if interrupted. Bronze is processed last, so ``customers``
    may be derived from it. Raw source files are not modified.
    """
    ids_to_erase = customers.where(is_filled("customer_id")).select(
        trim_and_lower("customer_id").alias("_person")
    )
    ids_to_erase = ids_to_erase.distinct().withColumn("_erase", F.lit(True))
    with cached(ids_to_erase):
        for table in (*silver, bronze):
            table.finish_rewrites()
            _check_no_stale_copies(table, ids_to_erase)
            _erase_from_table(table.as_stored(), ids_to_erase)


def _erase_from_table(table: Table, ids_to_erase: DataFrame) -> None:
    flagged = _flag_for_erasure(table.read(), ids_to_erase)
    if not (loads := distinct_values(flagged.where("_erase"), table.partition)):
        return
    redacted = {
        name: F.regexp_replace(name, _CUSTOMER_ID_PATTERN, f'$1"{ERASED}"')
        for name in _RAW_RECORD_COLUMNS
    }
    updates = {
        name: F.when(F.col("_erase") & F.col(name).isNotNull(), value).otherwise(
            F.col(name)
        )
        for name, value in (redacted | {"customer_id": F.lit(ERASED)}).items()
        if name in table.schema.names
    }
    table.rewrite_partitions(flagged.where(table.holds(loads)).withColumns(updates))


def _flag_for_erasure(df: DataFrame, ids_to_erase: DataFrame) -> DataFrame:
    """Add an ``_erase`` flag that is true for rows that still contain one of ``ids_to_erase``."""
    id_columns = [F.col("customer_id")] if "customer_id" in df.columns else []
    id_columns += [
        _extract_customer_id(name) for name in _RAW_RECORD_COLUMNS if name in df.columns
    ]
    keyed = df.withColumn("_person", F.nullif(F.coalesce(*id_columns), F.lit(ERASED)))
    return join_dimension(
        keyed.withColumn("_person", trim_and_lower("_person")), ids_to_erase, "_person"
    )


def _extract_customer_id(record_column: str) -> Column:
    token = F.regexp_extract(record_column, _CUSTOMER_ID_PATTERN, 2)
    candidates = (
        F.concat(F.lit('{"id":'), token, F.lit(suffix)) for suffix in ("}", '"}')
    )
    return F.coalesce(*(F.get_json_object(text, "$.id") for text in candidates))


def _check_no_stale_copies(table: Table, ids_to_erase: DataFrame) -> None:
    """Raise if a temporary copy left by an interrupted run contains ids to erase.

    A run deletes only its own temporary copies, so stale ones must be deleted manually.
    """
    for path, df in table.leftover_copies().items():
        if not _flag_for_erasure(df, ids_to_erase).where("_erase").isEmpty():
            raise RuntimeError(
                f"A stopped job left ids to erase in {path}; delete it first"
            )
