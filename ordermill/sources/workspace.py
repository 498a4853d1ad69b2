"""Materialize and cache intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ordermill.session import scoped_settings
from ordermill.sources.filesystem import ManagedFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_CACHE_CONFIG = {
    # Lets AQE size the cached partitions by data volume.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_scratch_folders_by_df: WeakKeyDictionary[DataFrame, ManagedFolder] = (
    WeakKeyDictionary()
)
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used as shared storage for intermediate data.

    Only local-mode sessions fall back to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _create_managed_scratch_folder(spark, label).address


def _create_managed_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_folder(spark), f"ordermill-{label}")
    folder.discard_at_exit()
    return folder


def materialize(rows: DataFrame, label: str, **write_options: str) -> DataFrame:
    """Write the rows to a scratch table and read them back to truncate their lineage.

    The result is a snapshot that supports column pruning and gives the planner its actual size.
    """
    spark = rows.sparkSession
    folder = _create_managed_scratch_folder(spark, label)
    rows.write.mode("append").options(**write_options).parquet(folder.address)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.address)
    _scratch_folders_by_df[materialized_df] = folder
    _scoped_folders.get([]).append(folder)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch tables behind ``materialize`` results, which must not be read again."""
    for df in dfs:
        _scratch_folders_by_df.pop(df).discard()


def supersede(previous_df: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Materialize the next iteration's result, then release ``previous_df``."""
    next_df = materialize(rows, label)
    release_materialized(previous_df)
    return next_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every scratch table that this thread materialized inside the block."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of the block. Lost partitions are recomputed."""
    with scoped_settings(rows.sparkSession, _CACHE_CONFIG):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield rows
        finally:
            rows.unpersist()
