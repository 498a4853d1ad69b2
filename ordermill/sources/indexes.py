"""Key indexes and partition statistics that let incremental jobs avoid full table scans.

Both are stored in hidden subdirectories of a table and built lazily. A full overwrite of that
table deletes them, and they are rebuilt on next use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ordermill.functions.text import is_filled
from ordermill.operators.skew import get_task_count
from ordermill.schemas import LONG, STRING, build_schema
from ordermill.sources import filesystem
from ordermill.sources.filesystem import join_path
from ordermill.sources.frames import distinct_values, create_local_df
from ordermill.sources.ledger import Ledger
from ordermill.sources.table import Table
from ordermill.sources.workspace import materialize

INDEX_BUCKETS_CONF_KEY = "spark.ordermill.indexBuckets"

_BUILT_MARKER = "_BUILT"


@dataclass(frozen=True)
class KeyIndex:
    """An index of the distinct combinations of the string columns ``key`` and ``places``.

    The index is bucketed by key. A lookup shuffles only the requested keys and streams the stored
    entries through a hash join, so historical data is never shuffled, regardless of the size of
    either side. The index is append-only, and inserts are idempotent.
    """

    table: Table
    key: str
    places: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return filesystem.exists(
            self.table.spark, join_path(self._folder(), _BUILT_MARKER)
        )

    def enter(self, incoming_df: DataFrame, history: DataFrame) -> DataFrame:
        """Index the incoming rows and return all existing and new entries for their keys.

        ``history`` is read only if the index does not exist yet.
        """
        entries_df = materialize(self._entries(incoming_df), "entries")
        with self._opened(history) as table_name:
            existing_df = self._search(table_name, entries_df)
            self._append(table_name, entries_df.subtract(existing_df))
        return existing_df.union(entries_df).distinct()

    def find(self, keys_df: DataFrame, history: DataFrame) -> DataFrame:
        """Return all index entries for the given keys."""
        with self._opened(history) as table_name:
            return self._search(table_name, keys_df)

    def keep_up(self, incoming_df: DataFrame) -> None:
        """Index the incoming rows if the index already exists."""
        if self.exists():
            self.enter(incoming_df, history=incoming_df)

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.where(is_filled(self.key)).select(self.key, *self.places).distinct()

    def _folder(self) -> str:
        """Return the index path, which encodes the bucket count so it is fixed at creation."""
        spark = self.table.spark
        parent = join_path(self.table.path, "_index", self.key)
        buckets = spark.conf.get(INDEX_BUCKETS_CONF_KEY, str(get_task_count(spark)))
        return next(
            filesystem.list_dir(spark, parent), join_path(parent, f"buckets-{buckets}")
        )

    def _buckets(self) -> int:
        return int(self._folder().rpartition("-")[2])

    @contextmanager
    def _opened(self, history: DataFrame) -> Iterator[str]:
        """Temporarily register the index in the catalog, which Spark requires for bucketing."""
        spark = self.table.spark
        path = self._folder()
        table_name = f"ordermill_{uuid.uuid4().hex}"
        schema_ddl = build_schema(
            **dict.fromkeys([self.key, *self.places], STRING)
        ).toDDL()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({self.key}) INTO {self._buckets()} BUCKETS LOCATION :folder",
            args={"folder": path},
        )
        try:
            if not filesystem.exists(spark, join_path(path, _BUILT_MARKER)):
                self._append(table_name, self._entries(history))
                filesystem.touch(spark, join_path(path, _BUILT_MARKER))
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _search(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        lookup_df = (
            keys_df.select(self.key).repartition(self._buckets(), self.key).distinct()
        )
        matched_df = self.table.spark.table(table_name).join(
            lookup_df.hint("shuffle_hash"), self.key, "left_semi"
        )
        return materialize(matched_df, "found")

    def _append(self, table_name: str, entries_df: DataFrame) -> None:
        entries_df.repartition(self._buckets(), self.key).write.insertInto(table_name)


def build_pruning_filter(
    table: Table, column: str, predicate: Column, notes_in: Table
) -> Column:
    """Combine a predicate on ``column`` with a filter that prunes partitions with no matches.

    The column must have low cardinality, such as a date. Each partition's distinct values are
    recorded once per version of its file listing, so only changed partitions are rescanned.
    """
    schema = build_schema(version=LONG, held=ArrayType(table.schema[column].dataType))
    ledger = Ledger(notes_in, schema, name=f"{column}_by_{table.partition}")
    files_by_partition = table.files().groupBy(F.col(table.partition).cast("string"))
    versions = dict(files_by_partition.agg(F.bit_xor(F.xxhash64("path"))).collect())
    is_current = F.col("version").isin(list(versions.values()))

    recorded = distinct_values(ledger.notes().where(is_current), "version")
    if changed := {
        value: version for value, version in versions.items() if version not in recorded
    }:
        changed_df = table.read().where(table.holds(changed))
        stats_df = changed_df.groupBy(table.partition).agg(
            F.collect_set(column).alias("held")
        )
        versions_df = create_local_df(
            table.spark, changed.items(), build_schema(value=STRING, version=LONG)
        )
        ledger.record(
            stats_df.join(
                versions_df, F.col(table.partition).eqNullSafe(F.col("value"))
            )
        )

    values_df = (
        ledger.notes()
        .where(is_current)
        .select("version", F.explode("held").alias(column))
    )
    matching = distinct_values(values_df.where(predicate), "version")
    return predicate & ~table.holds(
        [value for value in versions if versions[value] not in matching]
    )
