"""Helpers for creating a SparkSession and sharing it across concurrent writes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site for every column expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One pipeline run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation on, each session cloned for streaming or caching would recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden at submit time.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all lookup partitions fit this limit, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Attempting dictionary encoding on unique ID columns doubles the cost of caching.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are set at submit time."""
    startup_config = {**_STARTUP_CONFIG, **(settings or {})}
    spark = (
        SparkSession.builder.appName("ordermill")
        .config(map=startup_config)
        .getOrCreate()
    )
    for key, value in DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them when the last overlapping scope exits."""
    with _lock:
        for key, value in settings.items():
            if not _conf_ref_counts[spark, key]:
                _original_conf_values[spark, key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                _release_conf_override(spark, key)


def _release_conf_override(spark: SparkSession, key: str) -> None:
    _conf_ref_counts[spark, key] -= 1
    if _conf_ref_counts[spark, key]:
        return
    del _conf_ref_counts[spark, key]
    original_value = _original_conf_values.pop((spark, key))
    if original_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, original_value)


@contextmanager
def described_as(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of Spark jobs started within this context."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
