"""Raw to bronze: append raw JSON Lines files without cleaning them, adding lineage columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.columns import quoted
from ordermill.operators.parsing import infer_schema, parse_records
from ordermill.plans.lineage import IngestRun, path_load_date
from ordermill.session import run_concurrently
from ordermill.sources.frames import distinct_values
from ordermill.sources.lake import bronze_table
from ordermill.sources.ledger import Ledger
from ordermill.sources.lines import load_date_from_uri, list_files, read_lines
from ordermill.sources.table import Table, unshuffled
from ordermill.sources.workspace import materialize, scratch_scope

_ADDED_COLUMNS = (*schemas.LINEAGE.names, *schemas.INGEST_AUDIT.names)
_INGESTED_FILES = schemas.build_schema(source_file_uri=schemas.STRING)


def ingest_feeds(
    spark: SparkSession,
    orders_source: str,
    products_source: str,
    orders_target: str,
    products_target: str,
    run_id: str,
    load_date_mode: str = "FROM_PATH",
    load_date_value: str | None = None,
    *,
    clock: datetime | None = None,
    only_new: bool = False,
    infer: bool = False,
) -> None:
    """Append both feeds to their bronze tables using their declared schemas.

    By default every file under the source paths is appended, even if already ingested. With
    ``only_new``, each file is ingested exactly once across reruns and interruptions. With
    ``infer``, all fields are kept, including nested ones, with types inferred from this run's data.
    Declared string fields always remain strings, so that ids are consistent across runs.
    """
    run = IngestRun(
        run_id, load_date_mode, load_date_value, clock or datetime.now().astimezone()
    )
    orders = bronze_table(spark, orders_target, schemas.RAW_ORDERS)
    products = bronze_table(spark, products_target, schemas.RAW_PRODUCTS)
    ingest = ingest_new_files if only_new else ingest_files
    run_concurrently(
        spark,
        lambda: ingest(orders_source, orders, run, infer=infer),
        lambda: ingest(products_source, products, run, infer=infer),
    )


def source_fields(bronze: Table | DataFrame) -> StructType:
    """Return a bronze table's schema without the lineage and audit columns."""
    return StructType(
        [field for field in bronze.schema if field.name not in _ADDED_COLUMNS]
    )


def ingest_files(
    source: str, bronze: Table, run: IngestRun, *, infer: bool = False
) -> None:
    """Append every file under ``source`` to a bronze table, without a shuffle."""
    _append(read_lines(bronze.spark, source), bronze, run, infer)


def ingest_new_files(
    source: str, bronze: Table, run: IngestRun, *, infer: bool = False
) -> None:
    """Append the files under ``source`` not yet in bronze. Dates with no new files are not read."""
    files = list_files(bronze.spark, source)
    append_once(files, read_lines(bronze.spark, source), bronze, run, infer=infer)


@scratch_scope()
def append_once(
    files: DataFrame,
    lines: DataFrame,
    bronze: Table,
    run: IngestRun,
    *,
    infer: bool = False,
) -> None:
    """Append each line of ``files`` to bronze exactly once. Source files must be immutable.

    Files in the ledger are skipped without scanning bronze. An interrupted run may have written
    other files fully or in part; only their missing rows are appended. The pending file list can be
    large, so it stays in a table and only its load dates are collected, to prune the scans.
    """
    bronze.finish_rewrites()
    ledger = Ledger(bronze, _INGESTED_FILES)
    if not bronze.exists():
        _append(lines, bronze, run, infer)
        ledger.record(files)
        return
    pending = materialize(ledger.pending(files), "pending-files")
    if not (load_dates := distinct_values(pending, path_load_date())):
        return
    is_pending_date = load_date_from_uri().isin(
        distinct_values(pending, load_date_from_uri())
    )
    lines = _filter_by_files(lines.where(is_pending_date), pending)

    def filter_to_pending_files(df: DataFrame) -> DataFrame:
        can_prune = run.load_date_mode == "FROM_PATH"
        return _filter_by_files(
            df.where(bronze.holds(load_dates)) if can_prune else df, pending
        )

    stored_files = filter_to_pending_files(bronze.read_or_empty()).select(
        "source_file_uri"
    )
    if not stored_files.isEmpty():
        started_files = materialize(stored_files.distinct(), "begun-files")
        for generation in bronze.generations():
            _append_missing_rows(
                filter_to_pending_files(generation), lines, pending, bronze, run
            )
        lines = _filter_by_files(lines, started_files, how="left_anti")
    _append(lines, bronze, run, infer)
    ledger.record(pending)


def _filter_by_files(
    df: DataFrame, files: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return df.join(files.select("source_file_uri"), "source_file_uri", how)


def _append(lines: DataFrame, bronze: Table, run: IngestRun, infer: bool) -> None:
    schema = source_fields(bronze)
    if infer:
        non_string_columns = [
            field.name for field in schema if field.dataType != schemas.STRING
        ]
        schema = infer_schema(
            lines, schema, reserved=_ADDED_COLUMNS, open_types=non_string_columns
        )
        bronze = bronze_table(bronze.spark, bronze.path, schema)
    bronze.append(run.stamp(parse_records(lines, schema)), unshuffled)


def _append_missing_rows(
    existing: DataFrame,
    lines: DataFrame,
    files: DataFrame,
    bronze: Table,
    run: IngestRun,
) -> None:
    """Append the missing rows of partially ingested files, using the schema of ``existing``."""
    schema = source_fields(existing)
    compare_columns = [*map(quoted, schema.names), *schemas.INGEST_AUDIT.names]
    parsed = parse_records(
        _filter_by_files(lines, existing.select("source_file_uri").distinct()), schema
    )
    missing = parsed.select(*compare_columns).exceptAll(
        existing.select(*compare_columns)
    )
    target = bronze_table(bronze.spark, bronze.path, schema)
    target.append(run.stamp(missing.join(files, "source_file_uri")))
