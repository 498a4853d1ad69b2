"""Amendments applied to all subsequent silver builds, stored alongside the curated table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ordermill.functions.columns import null_safe_isin
from ordermill.schemas import STRING, TIME_CORRECTIONS, build_schema
from ordermill.sources import filesystem
from ordermill.sources.frames import distinct_values, create_local_df
from ordermill.sources.table import Table

_WITHDRAWN_RUNS_SCHEMA = build_schema(pipeline_run_id=STRING)


@dataclass(frozen=True)
class Amendments:
    """Store for withdrawn ingestion runs and order timestamps reparsed with alternative formats."""

    curated: Table

    def withdrawn_runs(self) -> set[str]:
        """Return the IDs of all withdrawn runs."""
        runs_df = self._read("withdrawn_runs", _WITHDRAWN_RUNS_SCHEMA)
        return set() if runs_df is None else distinct_values(runs_df, "pipeline_run_id")

    def still_counts(self) -> Column:
        """Return a predicate that excludes bronze rows from withdrawn runs."""
        return ~null_safe_isin("pipeline_run_id", self.withdrawn_runs())

    def withdraw(self, run_ids: Iterable[str]) -> None:
        """Mark the given runs as withdrawn."""
        if new_run_ids := sorted(set(run_ids) - self.withdrawn_runs()):
            runs_df = create_local_df(
                self.curated.spark, zip(new_run_ids), _WITHDRAWN_RUNS_SCHEMA
            )
            self._add("withdrawn_runs", runs_df)

    def corrections(self) -> DataFrame | None:
        """Return the timestamp corrections, or None if none have been written."""
        return self._read("time_corrections", TIME_CORRECTIONS)

    def correct(self, corrections_df: DataFrame) -> None:
        """Append timestamp corrections."""
        self._add("time_corrections", corrections_df.select(*TIME_CORRECTIONS.names))

    def _read(self, name: str, schema: StructType) -> DataFrame | None:
        spark = self.curated.spark
        path = self.curated.beside(name)
        return (
            spark.read.schema(schema).parquet(path)
            if filesystem.exists(spark, path)
            else None
        )

    def _add(self, name: str, df: DataFrame) -> None:
        df.hint("rebalance").write.mode("append").parquet(self.curated.beside(name))
