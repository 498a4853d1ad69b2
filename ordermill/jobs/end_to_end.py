"""Run the ingest, silver and gold jobs in order on the standard lake layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ordermill.functions.columns import null_safe_isin
from ordermill.jobs.gold import republish, restate_loads
from ordermill.jobs.ingest import ingest_feeds
from ordermill.jobs.silver import Loads, merge_loads, write_silver
from ordermill.operators.joins import union_by_name
from ordermill.operators.rules import Rule
from ordermill.plans.lineage import load_date_sort_key
from ordermill.plans.orders import STANDARD_RULES
from ordermill.plans.products import build_product_master
from ordermill.schemas import FEEDS, INT, LONG, STRING, build_schema
from ordermill.sources.bronze import read_feeds
from ordermill.sources.frames import distinct_values, create_local_df
from ordermill.sources.indexes import KeyIndex
from ordermill.sources.lake import Lake
from ordermill.sources.ledger import Ledger

# Tracks the bronze loads already applied to silver and gold. Neither count ever decreases, so a
# load whose counts match the ledger is unchanged, even if it has since been compacted.
_PROCESSED_LOADS = build_schema(
    feed=STRING, load=STRING, rows=LONG, withdrawn_rows=LONG
)


def ingest_lake(lake: Lake, run_id: str, **options: object) -> None:
    """Run ``ingest_feeds`` from a lake's raw directories to its bronze tables."""
    paths = [lake.path(layer, feed) for layer in ("raw", "bronze") for feed in FEEDS]
    ingest_feeds(lake.spark, *paths, run_id, **options)


def rebuild_lake(
    spark: SparkSession,
    root: str,
    run_id: str,
    *,
    clock: datetime | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    count_type: DataType = INT,
    infer: bool = False,
) -> Lake:
    """Ingest new files under ``<root>/raw``, then fully rebuild silver and gold.

    Each job reads the previous job's stored output. Reruns never double-count, even after an
    interruption. With ``infer``, bronze keeps every field of the new files, with inferred types.
    """
    lake = Lake(spark, root, count_type)
    ingest_lake(lake, run_id, clock=clock, only_new=True, infer=infer)
    _rebuild(lake, run_id, rules)
    return lake


def refresh_lake(
    spark: SparkSession,
    root: str,
    run_id: str,
    *,
    clock: datetime | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    count_type: DataType = INT,
    infer: bool = False,
) -> Lake:
    """Run the daily incremental refresh, producing the same tables as ``rebuild_lake``.

    Silver is rewritten for order loads with new files, and for older loads that reference a newly
    added product. Gold is restated for the order dates in those loads. Changes are detected from
    bronze and progress is recorded last, so an interrupted run can simply be rerun.
    Changing ``rules`` or ``count_type`` requires a full rebuild.
    """
    lake = Lake(spark, root, count_type)
    ingest_lake(lake, run_id, clock=clock, only_new=True, infer=infer)
    catch_up(lake, run_id, rules)
    return lake


def retract_runs(
    lake: Lake,
    ingest_runs: Iterable[str],
    run_id: str,
    *,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> None:
    """Recompute silver and gold as if ``ingest_runs`` had ingested no rows.

    Bronze is kept as the audit trail. The retraction is recorded first, so any later refresh or
    rebuild respects it and completes it if it was interrupted. Only loads that contained the
    retracted rows, were deduplicated against them or were enriched from them are rewritten.
    """
    lake.silver.amendments.withdraw(ingest_runs)
    catch_up(lake, run_id, rules)


def catch_up(lake: Lake, run_id: str, rules: Sequence[Rule] = STANDARD_RULES) -> None:
    """Incrementally sync silver and gold with the current contents of bronze."""
    ledger = Ledger(lake.silver.curated, _PROCESSED_LOADS)
    if not ledger.exists():
        _rebuild(lake, run_id, rules)
        return
    feeds = _read_feeds(lake)
    if changed := ledger.pending(_count_rows_per_load(lake, feeds)).collect():
        loads_per_feed = [
            {entry.load for entry in changed if entry.feed == feed} for feed in FEEDS
        ]
        # The ledger groups null load dates together with empty-string load dates.
        loads_per_feed = [
            loads | {None} if "" in loads else loads for loads in loads_per_feed
        ]
        _update_incrementally(lake, run_id, rules, *feeds, *loads_per_feed)
        ledger.record(create_local_df(lake.spark, changed, _PROCESSED_LOADS))


def _read_feeds(lake: Lake) -> list[DataFrame]:
    return read_feeds(lake.spark, *(lake.path("bronze", feed) for feed in FEEDS))


def _count_rows_per_load(lake: Lake, feeds: list[DataFrame]) -> DataFrame:
    """Count the rows in each bronze load. Needs only Parquet footers unless a run is retracted."""
    is_withdrawn = ~lake.silver.amendments.still_counts()
    flagged_feeds = (
        df.select(F.lit(feed), load_date_sort_key(), is_withdrawn).toDF(
            "feed", "load", "is_withdrawn"
        )
        for feed, df in zip(FEEDS, feeds)
    )
    counts = F.count("*").alias("rows"), F.count_if("is_withdrawn").alias(
        "withdrawn_rows"
    )
    return union_by_name(*flagged_feeds).groupBy("feed", "load").agg(*counts)


def _rebuild(lake: Lake, run_id: str, rules: Sequence[Rule]) -> None:
    feeds = _read_feeds(lake)
    load_counts = create_local_df(
        lake.spark, _count_rows_per_load(lake, feeds).collect(), _PROCESSED_LOADS
    )
    write_silver(*feeds, lake.silver, run_id, rules=rules)
    republish(lake.silver.curated.read(), lake.gold, unique=True)
    Ledger(lake.silver.curated, _PROCESSED_LOADS).record(load_counts)


def _update_incrementally(
    lake: Lake,
    run_id: str,
    rules: Sequence[Rule],
    orders: DataFrame,
    products: DataFrame,
    order_loads: Loads,
    product_loads: Loads,
) -> None:
    loads = set(order_loads)
    product_index = KeyIndex(lake.silver.curated, "product_id", ("load_date",))
    product_index.keep_up(orders.where(null_safe_isin("load_date", loads)))
    if product_loads:
        changed_ids = _find_changed_products(
            products, product_loads, lake.silver.amendments.still_counts()
        )
        loads |= distinct_values(
            product_index.find(changed_ids, history=orders), "load_date"
        )
    written_loads = merge_loads(
        orders, products, lake.silver, loads, run_id, rules=rules
    )
    restate_loads(orders, lake.silver, lake.gold, written_loads)


def _find_changed_products(
    products: DataFrame, loads: Loads, is_active: Column
) -> DataFrame:
    """Return the product ids whose master record is in ``loads``, or was before a retraction."""
    candidates = union_by_name(
        build_product_master(products.where(is_active)), products.where(~is_active)
    )
    return candidates.where(null_safe_isin("load_date", loads)).select("product_id")
