"""Lineage: which file, run and load a bronze row came from."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources for a run's load date: the file path, a caller-supplied value, or the run's start time.
LOAD_DATE_MODES = ("FROM_PATH", "STATIC", "CURRENT_DATE")

# Captures the date in a load_date partition directory name.
_LOAD_DATE_PATTERN = r"load_date=(\d{4}-\d{2}-\d{2})"


def file_name() -> Column:
    """Extract the file name from the ``file_path`` column."""
    return F.substring_index("file_path", "/", -1)


def path_load_date() -> Column:
    """Return the date of the first ``load_date`` partition in ``file_path``, or null."""
    return F.nullif(F.regexp_extract("file_path", _LOAD_DATE_PATTERN, 1), F.lit(""))


@dataclass(frozen=True)
class IngestRun:
    """An ingestion run. Its start time is captured once, so all feeds share the same timestamp.

    A timezone-naive ``clock`` is treated as UTC.
    """

    run_id: str
    load_date_mode: str = "FROM_PATH"
    load_date_value: str | None = None
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.load_date_mode not in LOAD_DATE_MODES:
            raise ValueError(
                f"Unknown load date mode {self.load_date_mode!r}; choose from {LOAD_DATE_MODES}"
            )
        if self.load_date_mode == "STATIC" and not self.load_date_value:
            raise ValueError("Load date mode STATIC needs a load date value")

    @property
    def started(self) -> datetime:
        """The run's start time in UTC."""
        return (
            self.clock.astimezone(UTC)
            if self.clock.tzinfo
            else self.clock.replace(tzinfo=UTC)
        )

    def load_date(self) -> Column:
        """Return the load date that this run assigns to a row with a ``file_path``."""
        if self.load_date_mode == "FROM_PATH":
            return path_load_date()
        if self.load_date_mode == "STATIC":
            return F.lit(self.load_date_value)
        return F.lit(self.started.date().isoformat())

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the four lineage columns to rows that have a ``file_path``."""
        return df.withColumns(
            {
                "source_file_name": file_name(),
                "ingestion_timestamp": F.lit(self.started),
                "load_date": self.load_date(),
                "pipeline_run_id": F.lit(self.run_id),
            }
        )


def arrival_order(source_fields: list[str]) -> tuple[str, ...]:
    """Return the columns that sort bronze rows by arrival (ascending, nulls first).

    Rows from the same file share their lineage values, so the source fields break ties. This makes
    the choice of the first row deterministic.
    """
    return ("load_date", "source_file_name", "ingestion_timestamp", *source_fields)


def load_date_sort_key(load_date: Column | str = "load_date") -> Column:
    """Return the load date as a non-null string that sorts undated loads first."""
    return F.coalesce(load_date, F.lit(""))
