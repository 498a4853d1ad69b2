"""A Parquet directory with a declared schema and a single partition column."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordermill.functions.columns import null_safe_isin, quoted
from ordermill.session import scoped_settings
from ordermill.sources import filesystem
from ordermill.sources.filesystem import ManagedFolder, join_path
from ordermill.sources.frames import create_empty_df

# Distributes rows across write tasks. By default, rows are rebalanced by partition value.
Layout = Callable[[DataFrame], DataFrame]

_WRITE_CONFIG = {
    # Writing a small table is dominated by opening one file per partition value, so AQE must not
    # coalesce its shuffle into fewer tasks than there are cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# IDs compress much better with this codec than with Spark's default.
_CODEC = "zstd"

# The schema of Spark's binary file source.
_FILE_LISTING_DDL = """
    path string NOT NULL, modificationTime timestamp NOT NULL, length long NOT NULL, content binary
"""
_REWRITES_FOLDER = "_rewrites"
_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"

# Spark writes empty strings to the null partition, so a sentinel keeps them separate.
_EMPTY_STRING_SENTINEL = "__EMPTY_TEXT__"
# The UUID shared by the names of all files from the same write.
_WRITE_ID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_FOOTER_THREADS = 16


def unshuffled(rows: DataFrame) -> DataFrame:
    """Skip the write shuffle, for rows read from files that each hold one partition value."""
    return rows


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table. There is no locking, so concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "load_date"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return filesystem.exists(self.spark, self.path)

    def beside(self, label: str) -> str:
        """Return a hidden sidecar path for metadata that must survive a full table overwrite."""
        parent, separator, name = str(self.path).rstrip("/").rpartition("/")
        return join_path(f"{parent}{separator}_notes", name, label)

    def as_stored(self) -> Table:
        """Return this table with the merged schema of its files. Column types must not conflict."""
        if self.read_or_empty().isEmpty():
            return self
        stored_df = self._load(
            self.spark.read.format("parquet").option("mergeSchema", True)
        )
        return self._with_schema(self._partition_last(stored_df.schema))

    def read(self) -> DataFrame:
        """Read with the declared schema. Raise if the table is missing or partially rewritten."""
        self._refuse_unfinished()
        return self._decoded(self._scan())

    def generations(self) -> list[DataFrame]:
        """Read the table as one DataFrame per distinct file schema.

        This works even if column types conflict between writes. One footer is read per write.
        """
        self._refuse_unfinished()
        write_id_col = F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 0)
        files_df = self._load(
            self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        )
        sample_files = dict(
            sorted(files_df.groupBy(write_id_col).agg(F.min("path")).collect())
        )
        writes_by_schema = defaultdict(list)
        with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
            for write_id, schema in zip(
                sample_files, pool.map(self._schema_of_file, sample_files.values())
            ):
                writes_by_schema[schema.json()].append(write_id)

        def read_schema_version(schema_json: str, write_ids: list[str]) -> DataFrame:
            table = self._with_schema(StructType.fromJson(json.loads(schema_json)))
            df = table._scan()
            return table._decoded(
                df.where(write_id_col.isin(write_ids))
                if len(writes_by_schema) > 1
                else df
            )

        return [read_schema_version(*item) for item in writes_by_schema.items()]

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def read_range(self, start: object, end: object) -> DataFrame:
        """Read the partitions from ``start`` to ``end`` inclusive, pruning all others."""
        return self.read().where(F.col(self.partition).between(start, end))

    def stream(self, **options: object) -> DataFrame:
        """Stream rows from new data files. Options go to Spark's file source.

        Files deleted by a rewrite before being read are skipped, as their rows arrive in new files.
        """
        reader = self.spark.readStream.options(ignoreMissingFiles=True, **options)
        # Micro-batches always have the partition column last, even if the table started out empty.
        stream_df = reader.schema(self._partition_last(self.schema)).parquet(self.path)
        return self._decoded(stream_df)

    def files(self) -> DataFrame:
        """List each data file with its partition value, ``path`` and ``length`` in bytes."""
        schema = StructType.fromDDL(_FILE_LISTING_DDL).add(self.schema[self.partition])
        paths = filesystem.list_dir(self.spark, self.path)
        if any(
            path.startswith(join_path(self.path, f"{self.partition}="))
            for path in paths
        ):
            files_df = self._load(self.spark.read.format("binaryFile").schema(schema))
        else:
            files_df = create_empty_df(self.spark, schema)
        return self._renamed(files_df, _EMPTY_STRING_SENTINEL, "").select(
            self.partition, "path", "length"
        )

    def holds(self, partition_values: Collection) -> Column:
        """Return a null-safe filter that selects the given partitions."""
        return null_safe_isin(self.partition, partition_values)

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append rows to the table."""
        self.finish_rewrites()
        self._write(rows, "append", layout=layout)

    def replace(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, "overwrite", layout=layout)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.finish_rewrites()
        self._write(rows, "overwrite", "dynamic")

    def replace_where(
        self, partition_filter: Column, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Like ``replace_partitions``, but also truncate matching partitions with no new rows."""
        self.finish_rewrites()
        grouped_files = (
            self.files()
            .where(partition_filter)
            .groupBy(F.col(self.partition).cast("string"))
        )
        sample_files = grouped_files.agg(F.min("path")).collect()
        self._write(rows, "overwrite", "dynamic", layout)
        for partition_value, old_file in sample_files:
            if filesystem.exists(self.spark, old_file):
                self._overwrite_with_nothing(partition_value)

    def rewrite_partitions(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Like ``replace_partitions``, but safe for rows read from this same table.

        Spark commits partitions one at a time, so a failure could lose the only copy of some rows.
        They are first staged in a hidden directory, from which ``finish_rewrites`` can retry the
        overwrite. Call ``finish_rewrites`` before reading the rows to be rewritten.
        """
        staging_dir = ManagedFolder(
            self.spark, join_path(self.path, _REWRITES_FOLDER), "rows"
        )
        self._declared_columns(rows).write.parquet(
            staging_dir.address, "append", compression=_CODEC
        )
        filesystem.touch(self.spark, join_path(staging_dir.address, _READY_MARKER))
        self._apply(staging_dir.address, self.schema, layout)
        staging_dir.discard()

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was interrupted after its rows were staged."""
        for staging_path in self._unfinished_rewrites():
            self._apply(staging_path, self.spark.read.parquet(staging_path).schema)

    def leftover_copies(self) -> dict[str, DataFrame]:
        """Return the staged data left behind by interrupted rewrites, keyed by path."""
        staging_paths = filesystem.list_dir(
            self.spark, join_path(self.path, _REWRITES_FOLDER)
        )
        return {
            path: self.spark.read.schema(self.schema).parquet(path)
            for path in staging_paths
        }

    def _refuse_unfinished(self) -> None:
        if self._unfinished_rewrites():
            raise RuntimeError(
                f"A rewrite of {self.path} is unfinished; run its job again"
            )

    def _unfinished_rewrites(self) -> list[str]:
        return [
            path
            for path in filesystem.list_dir(
                self.spark, join_path(self.path, _REWRITES_FOLDER)
            )
            if filesystem.exists(self.spark, join_path(path, _READY_MARKER))
            and not filesystem.exists(self.spark, join_path(path, _APPLIED_MARKER))
        ]

    def _apply(
        self, staging_path: str, schema: StructType, layout: Layout | None = None
    ) -> None:
        staged_df = self.spark.read.schema(schema).parquet(staging_path)
        self._with_schema(schema)._write(staged_df, "overwrite", "dynamic", layout)
        filesystem.touch(self.spark, join_path(staging_path, _APPLIED_MARKER))

    def _overwrite_with_nothing(self, partition_value: str | None) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({quoted(self.partition)} = :value) "
            "SELECT * FROM {nothing}",
            args={
                "value": (
                    _EMPTY_STRING_SENTINEL if partition_value == "" else partition_value
                )
            },
            stored=self._scan(),
            nothing=create_empty_df(self.spark, self.schema).drop(self.partition),
        )

    def _with_schema(self, schema: StructType) -> Table:
        return Table(self.spark, self.path, schema, self.partition)

    def _partition_last(self, schema: StructType) -> StructType:
        data_fields = [field for field in schema if field.name != self.partition]
        return StructType([*data_fields, self.schema[self.partition]])

    def _schema_of_file(self, path: str) -> StructType:
        with scoped_settings(
            self.spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
        ):
            return self._partition_last(self.spark.read.parquet(path).schema)

    def _scan(self) -> DataFrame:
        return self._load(self.spark.read.format("parquet").schema(self.schema))

    def _load(self, reader: DataFrameReader) -> DataFrame:
        return filesystem.load(self.spark, reader, self.path)

    def _declared_columns(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.schema.names))

    def _decoded(self, scan_df: DataFrame) -> DataFrame:
        return self._renamed(
            self._declared_columns(scan_df), _EMPTY_STRING_SENTINEL, ""
        )

    def _renamed(self, rows: DataFrame, old: str, new: str) -> DataFrame:
        """Replace ``old`` with ``new`` in the partition column, if it is a string column."""
        if not isinstance(self.schema[self.partition].dataType, StringType):
            return rows
        column = F.col(self.partition)
        return rows.withColumn(
            self.partition, F.when(column == old, new).otherwise(column)
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        layout: Layout | None = None,
    ) -> None:
        rows = self._renamed(self._declared_columns(rows), "", _EMPTY_STRING_SENTINEL)
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        output_df = layout(rows) if layout else rows.hint("rebalance", self.partition)
        with scoped_settings(rows.sparkSession, _WRITE_CONFIG):
            writer = output_df.write.mode(mode).option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.partitionBy(self.partition).parquet(self.path, compression=_CODEC)
