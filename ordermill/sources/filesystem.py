"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from ordermill.session import scoped_settings

# On a mounted disk, listing thousands of directories is faster than starting a parallel listing job.
_MOUNTED_LISTING_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"
}


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def load(spark: SparkSession, reader: DataFrameReader, folder: str) -> DataFrame:
    """Call ``reader.load`` with partition discovery tuned for the underlying file system."""
    fs, _ = _get_fs_and_path(spark, folder)
    is_mounted = fs.getUri().getScheme() == "file"
    with scoped_settings(spark, _MOUNTED_LISTING_CONFIG if is_mounted else {}):
        return reader.load(folder)


def list_dir(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths directly under ``folder``, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield join_path(folder, status.getPath().getName())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class ManagedFolder:
    """A newly created, uniquely named directory. This library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self.address = join_path(parent_dir, f"{prefix}-{uuid.uuid4().hex}")
        self._filesystem, self._path = _get_fs_and_path(spark, self.address)
        self._filesystem.mkdirs(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._filesystem.deleteOnExit(self._path)
