"""Read JSON Lines source files as raw text lines with source file metadata.

A source file is normally a plain file. It may also be a directory named
``file_path=<escaped path>`` whose part files together represent the file at that path, which lets
multiple tasks write one very large source file in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import percent_decode
from ordermill.sources.filesystem import load

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_PARTS_FOLDER_PREFIX = "file_path="


def _with_file_metadata(scan_df: DataFrame, *columns: Column) -> DataFrame:
    uri = F.col("_metadata.file_path")
    path = F.col("file_path")
    parent_dir = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    is_part_file = F.col("_folder").startswith(_PARTS_FOLDER_PREFIX)
    logical_path = F.substr("_folder", F.lit(len(_PARTS_FOLDER_PREFIX) + 1))
    # Replace the two escapes found in every such directory so most rows skip the slow full decode.
    for escape, character in (("%252F", "/"), ("%253D", "=")):
        logical_path = F.replace(logical_path, F.lit(escape), F.lit(character))
    decoded_path = percent_decode(
        F.when(is_part_file, percent_decode(path)).otherwise(path)
    )
    return (
        scan_df.select(
            uri.alias("source_file_uri"), parent_dir.alias("_folder"), *columns
        )
        .withColumn(
            "file_path",
            F.when(is_part_file, logical_path).otherwise(F.col("source_file_uri")),
        )
        .withColumn(
            "file_path", F.when(path.contains("%"), decoded_path).otherwise(path)
        )
        .drop("_folder")
    )


def load_date_from_uri() -> Column:
    """Extract the first load date in ``source_file_uri``, or an empty string if there is none.

    The URI is not decoded, because Spark re-evaluates file filters for every row.
    """
    return F.regexp_extract(
        "source_file_uri", r"load_date(?:=|%253D)(\d{4}-\d{2}-\d{2})", 1
    )


def _select_lines(text_df: DataFrame) -> DataFrame:
    return _with_file_metadata(text_df, F.col("value").alias("line_text"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read lines as ``source_file_uri``, original ``file_path`` and ``line_text``."""
    return _select_lines(
        load(spark, spark.read.format("text").options(**_READ_OPTIONS), folder)
    )


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream new files with the columns of ``read_lines``. Options go to Spark's file source."""
    return _select_lines(
        spark.readStream.format("text").options(**_READ_OPTIONS, **options).load(folder)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``source_file_uri`` and ``file_path`` without opening it."""
    return _with_file_metadata(
        load(spark, spark.read.format("binaryFile").options(**_READ_OPTIONS), folder)
    )


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Restore source files from a line archive into a directory, keeping any existing files."""
    lines_df = archive_df.select("file_path", "line_text").hint(
        "rebalance", "file_path"
    )
    lines_df.write.mode("append").partitionBy("file_path").text(folder)
