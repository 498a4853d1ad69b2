"""Bronze to silver: split orders into the curated and rejected tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import null_safe_isin
from ordermill.functions.text import is_filled
from ordermill.operators.rules import (
    REJECTION_REASON_COLUMN,
    Rule,
    filter_valid,
    classify,
)
from ordermill.plans.orders import (
    STANDARD_RULES,
    classify_orders,
    recover_corrected_orders,
    to_curated_rows,
    prepare_for_validation,
    to_rejected_rows,
)
from ordermill.session import run_concurrently
from ordermill.sources.bronze import read_feeds
from ordermill.sources.frames import distinct_values
from ordermill.sources.indexes import KeyIndex
from ordermill.sources.lake import SilverTables
from ordermill.sources.table import Layout, Table
from ordermill.sources.volume import LoadVolume
from ordermill.sources.workspace import cached, materialize, scratch_scope

Loads = Collection[str | None]

WRITE_MODES = {"replace": Table.replace, "append": Table.append}

# Columns of the classified rows that neither silver table needs.
_TRANSIENT_COLUMNS = ("ingestion_timestamp", "pipeline_run_id", "is_repeat")

# Indexing moves each incoming id several times, so it only helps below this fraction of all rows.
_INDEX_FRACTION_THRESHOLD = 0.25


def build_silver(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    curated_path: str,
    rejected_path: str,
    run_id: str,
    *,
    mode: str = "replace",
    rules: Sequence[Rule] = STANDARD_RULES,
) -> SilverTables:
    """Clean, deduplicate, validate and enrich all bronze data.

    Mode ``replace`` fully rebuilds both tables, so rerunning it also recovers from an interrupted
    run. Mode ``append`` adds to them and duplicates any rows they already contain.
    Bronze may use a declared or inferred schema. Withdrawn runs are excluded, and orders recovered
    by a replay are preserved.
    """
    orders, products = read_feeds(spark, orders_path, products_path)
    silver = SilverTables.at(spark, curated_path, rejected_path)
    write_silver(orders, products, silver, run_id, mode=mode, rules=rules)
    return silver


@scratch_scope()
def write_silver(
    orders: DataFrame,
    products: DataFrame,
    silver: SilverTables,
    run_id: str,
    *,
    mode: str = "replace",
    rules: Sequence[Rule] = STANDARD_RULES,
) -> None:
    """Write silver from already loaded bronze DataFrames. See ``build_silver``."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {tuple(WRITE_MODES)}"
        )
    if mode == "append":
        _order_index(silver).keep_up(orders)
    is_active = silver.amendments.still_counts()
    _write_silver_tables(
        orders.where(is_active),
        products.where(is_active),
        silver,
        run_id,
        rules,
        WRITE_MODES[mode],
    )


def _order_index(silver: SilverTables) -> KeyIndex:
    return KeyIndex(silver.curated, "order_id", ("load_date", "pipeline_run_id"))


def _write_silver_tables(
    orders: DataFrame,
    products: DataFrame,
    silver: SilverTables,
    run_id: str,
    rules: Sequence[Rule],
    write: Callable[[Table, DataFrame, Layout | None], None],
    other_load_keys: DataFrame | None = None,
) -> None:
    volume = LoadVolume.of(orders)
    classified = classify(
        prepare_for_validation(orders, other_load_keys, bulk=volume.is_bulk), rules
    )
    with cached(classified.drop(*_TRANSIENT_COLUMNS)) as classified:
        curated = _build_curated(classified, products, silver, run_id, other_load_keys)
        run_concurrently(
            classified.sparkSession,
            lambda: write(silver.curated, curated, volume.layout),
            lambda: write(silver.rejected, to_rejected_rows(classified, run_id), None),
        )


def _build_curated(
    classified: DataFrame,
    products: DataFrame,
    silver: SilverTables,
    run_id: str,
    other_load_keys: DataFrame | None = None,
) -> DataFrame:
    """Return valid rows, plus recovered rows whose id is not curated in these or other loads."""
    valid = filter_valid(classified)
    corrections = silver.amendments.corrections()
    curated = to_curated_rows(valid, products, run_id)
    if corrections is None:
        return curated
    recovered = recover_corrected_orders(classified, corrections).join(
        valid, "order_id", "left_anti"
    )
    if other_load_keys is not None:
        overlapping_loads = distinct_values(
            other_load_keys.join(corrections, "order_id", "left_semi"), "load_date"
        )
        already_curated = silver.curated.read_or_empty().where(
            silver.curated.holds(overlapping_loads)
        )
        recovered = recovered.join(already_curated, "order_id", "left_anti")
    replayed = to_curated_rows(recovered, products, F.col("replay_run_id"))
    return curated.unionByName(materialize(replayed, "recovered"))


@scratch_scope()
def merge_loads(
    orders: DataFrame,
    products: DataFrame,
    silver: SilverTables,
    loads: Loads,
    run_id: str,
    *,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> Loads:
    """Incrementally update the given silver load dates to match a full rebuild from ``orders``.

    ``orders`` is all of bronze, but ids in other loads are looked up in an index. The first merge
    covering under a quarter of the rows creates that index; until then, ids are read from bronze.
    Other loads are rewritten only if an id's first occurrence moves between them and one of the
    given loads. Each load is overwritten in full, so the merge is idempotent.
    Returns all load dates that were written.
    """
    if not loads:
        return set()
    loads = set(loads)
    is_active = silver.amendments.still_counts()
    entries = _lookup_id_entries(orders, silver, loads)
    if superseded_loads := _find_superseded_loads(
        entries, loads, is_active, silver.amendments.corrections()
    ):
        loads |= superseded_loads
        entries = _lookup_id_entries(orders, silver, loads)
    is_selected = null_safe_isin("load_date", loads)
    other_load_keys = entries.where(~is_selected & is_active).select(
        "order_id", "load_date"
    )
    selected_orders = orders.where(is_selected & is_active)

    def replace_loads(table: Table, df: DataFrame, layout: Layout | None) -> None:
        table.replace_where(is_selected, df, layout)

    _write_silver_tables(
        selected_orders,
        products.where(is_active),
        silver,
        run_id,
        rules,
        replace_loads,
        other_load_keys,
    )
    return loads


def _lookup_id_entries(
    orders: DataFrame, silver: SilverTables, loads: Loads
) -> DataFrame:
    """Return every load and run for each order id in ``loads``. May include other ids too."""
    index = _order_index(silver)
    if not index.exists():
        row_counts = LoadVolume.of(orders).rows_by_load
        if sum(
            row_counts.get(load, 0) for load in loads
        ) >= _INDEX_FRACTION_THRESHOLD * sum(row_counts.values()):
            return orders.where(is_filled(index.key)).select(index.key, *index.places)
    return index.enter(orders.where(null_safe_isin("load_date", loads)), history=orders)


def _find_superseded_loads(
    entries: DataFrame, loads: Loads, is_active: Column, corrections: DataFrame | None
) -> set[str | None]:
    """Return the other loads that would supply an id's curated row in the absence of ``loads``.

    The result is derived from bronze alone, so retrying an interrupted merge finds the same loads.
    """
    is_selected = null_safe_isin("load_date", loads)
    load = F.struct("load_date")
    earliest_loads = entries.groupBy("order_id").agg(
        F.min(F.when(is_selected, load)).alias("own"),
        F.min(F.when(~is_selected & is_active, load)).alias("other"),
    )
    if corrections is not None:
        recovered = corrections.select("order_id", load.alias("other"))
        earliest_loads = earliest_loads.unionByName(
            earliest_loads.drop("other").join(recovered, "order_id")
        )
    return distinct_values(
        earliest_loads.where("own < other"), "other.load_date"
    ) - set(loads)


def quarantine_bad_loads(
    orders: DataFrame,
    products: DataFrame,
    silver: SilverTables,
    quarantine: Table,
    run_id: str,
    max_rejection_rate: float = 0.25,
) -> DataFrame:
    """Rebuild silver, routing valid orders from loads with too many rejects to ``quarantine``.

    Returns each load's quality check result and its row count in the stored curated table.
    """
    is_active = silver.amendments.still_counts()
    with cached(
        classify_orders(orders.where(is_active)).drop(*_TRANSIENT_COLUMNS)
    ) as classified:
        load_quality = materialize(
            _evaluate_load_quality(classified, max_rejection_rate), "verdicts"
        )
        is_quarantined = quarantine.holds(
            distinct_values(load_quality.where(~F.col("passed")), "load_date")
        )
        valid = _build_curated(classified, products.where(is_active), silver, run_id)
        run_concurrently(
            orders.sparkSession,
            lambda: silver.curated.replace(valid.where(~is_quarantined)),
            lambda: quarantine.replace(valid.where(is_quarantined)),
            lambda: silver.rejected.replace(to_rejected_rows(classified, run_id)),
        )
    published_counts = (
        silver.curated.read().groupBy(F.col("load_date").alias("stored_load")).count()
    )
    return load_quality.join(
        published_counts, F.expr("load_date <=> stored_load"), "left"
    ).select(*load_quality.columns, F.zeroifnull("count").alias("published_rows"))


def _evaluate_load_quality(
    classified: DataFrame, max_rejection_rate: float
) -> DataFrame:
    row_count = F.col("count")
    is_rejected = F.col(REJECTION_REASON_COLUMN).isNotNull()
    rejected_count = F.sum(F.when(is_rejected, row_count).otherwise(0))
    rejection_rate = rejected_count / F.sum(row_count)
    return (
        classified.groupBy("load_date", REJECTION_REASON_COLUMN)
        .count()
        .groupBy("load_date")
        .agg(
            F.sum(row_count).alias("bronze_rows"),
            rejected_count.alias("rejected_rows"),
            rejection_rate.alias("rejected_share"),
            F.min(F.when(is_rejected, F.struct(-row_count, REJECTION_REASON_COLUMN)))[
                REJECTION_REASON_COLUMN
            ].alias("top_reason"),
            (rejection_rate <= max_rejection_rate).alias("passed"),
        )
    )
