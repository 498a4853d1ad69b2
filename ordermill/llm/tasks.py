"""Run NumPy and Arrow code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ordermill
from ordermill.sources.filesystem import join_path, write_new_file
from ordermill.sources.workspace import create_scratch_folder

CHUNK_BYTES = 5 << 20

# By default, Spark sends batches of up to 64 MB, and both the JVM and Python keep several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func``, which returns columns keyed by name, to non-empty chunks of ``df``.

    A chunk holds at most ``chunk_bytes``, unless it is a single row.
    """
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _pieces(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group sizes."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )

    return df.groupBy(key).applyInArrow(run, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to its input column in chunks."""
    _configure_session(spark)

    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in _pieces(values, CHUNK_BYTES)])

    return F.arrow_udf(run, return_type)


def _pieces[T: (pa.Array, pa.RecordBatch)](rows: T, max_bytes: int) -> Iterator[T]:
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from _pieces(rows[: len(rows) // 2], max_bytes)
        yield from _pieces(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless the user already has, and ship the package to executors.

    The setting is not restored because Spark reads it only when a plan is executed.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, unless it was already submitted as an archive."""
    context = spark.sparkContext
    package_dir = Path(ordermill.__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "library")
    archive_path = join_path(folder, folder.rpartition("/")[2] + ".zip")
    write_new_file(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
    _contexts_with_package.add(context)
