"""A small log of a table's processed inputs, stored in a hidden subdirectory of the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.sources import filesystem
from ordermill.sources.frames import create_empty_df
from ordermill.sources.table import Table
from ordermill.sources.workspace import materialize


@dataclass(frozen=True)
class Ledger:
    """One entry per input file or load. Each run appends a file, with compaction at ``max_files``.

    Jobs update the ledger last. An earlier failure leaves the input pending, so processing of
    pending input must be idempotent. A full overwrite of the table deletes its ledger.
    """

    table: Table
    schema: StructType
    max_files: int = 100
    name: str = "entries"

    @property
    def path(self) -> str:
        """The ledger path. Table readers skip directories that start with an underscore."""
        return filesystem.join_path(self.table.path, "_ledger", self.name)

    def exists(self) -> bool:
        """Return whether the ledger has been written."""
        return filesystem.exists(self.table.spark, self.path)

    def notes(self) -> DataFrame:
        """Return all ledger entries."""
        if not self.exists():
            return create_empty_df(self.table.spark, self.schema)
        return self.table.spark.read.schema(self.schema).parquet(self.path)

    def pending(self, inputs_df: DataFrame) -> DataFrame:
        """Return the inputs that have no matching ledger entry."""
        return inputs_df.join(self.notes(), self.schema.names, "left_anti")

    def record(self, new_entries_df: DataFrame) -> None:
        """Append one run's entries, compacting the ledger if needed."""
        entries_df = new_entries_df.select(*self.schema.names)
        mode = "append"
        if len(self.notes().inputFiles()) >= self.max_files:
            # A failed overwrite can lose entries, which only makes those inputs pending again.
            entries_df = materialize(self.notes().union(entries_df), "ledger")
            mode = "overwrite"
        entries_df.hint("rebalance").write.mode(mode).parquet(self.path)
