"""Measure a job's input volume and choose a write layout to match."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

BULK_ROWS_CONF_KEY = "spark.ordermill.bulkRows"
DEFAULT_BULK_ROWS = 500_000

_MAX_FILES_PER_TASK = 64


@dataclass(frozen=True)
class LoadVolume:
    """Row counts per load, and whether their total reaches ``spark.ordermill.bulkRows``."""

    rows_by_load: Mapping[str | None, int]
    is_bulk: bool

    @classmethod
    def of(cls, rows: DataFrame) -> LoadVolume:
        """Count rows per load, reading only the ``load_date`` column."""
        row_counts = dict(rows.groupBy("load_date").count().collect())
        bulk_threshold = int(
            rows.sparkSession.conf.get(BULK_ROWS_CONF_KEY, str(DEFAULT_BULK_ROWS))
        )
        return cls(row_counts, sum(row_counts.values()) >= bulk_threshold)

    def layout(self, rows: DataFrame) -> DataFrame:
        """Skip the shuffle for bulk input with few loads, writing one file per task and load.

        Small input or many loads would produce tiny files, so those are rebalanced by load date.
        """
        if self.is_bulk and len(self.rows_by_load) <= _MAX_FILES_PER_TASK:
            return rows
        return rows.hint("rebalance", "load_date")


def by_volume(rows: DataFrame) -> DataFrame:
    """Apply a volume-based layout. Use for rows that are cheap to count, such as a stored table."""
    return LoadVolume.of(rows).layout(rows)
