"""Compact the small files that repeated appends leave in a table."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import quoted
from ordermill.operators.skew import salt
from ordermill.schemas import INT, build_schema
from ordermill.sources.frames import create_local_df
from ordermill.sources.table import Table

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return each partition's data ``files`` count and ``bytes``, using only the file listing."""
    per_partition = table.files().groupBy(table.partition)
    return per_partition.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Rewrite partitions in place if they have more files than the target file size requires.

    Preserves all rows and stored columns, including undeclared ones. Rerun it if interrupted.
    """
    table.finish_rewrites()
    target_counts = {
        partition_value: target_count
        for partition_value, file_count, total_bytes in get_partition_file_stats(
            table
        ).collect()
        if file_count > (target_count := math.ceil(total_bytes / target_file_bytes))
    }
    if not target_counts:
        return
    table = table.as_stored()
    # Assign each partition a contiguous range of task ids, one per output file.
    task_ranges = create_local_df(
        table.spark,
        zip(
            target_counts,
            target_counts.values(),
            accumulate(target_counts.values(), initial=0),
        ),
        build_schema(
            _value=table.schema[table.partition].dataType, _files=INT, _first_task=INT
        ),
    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        columns = [quoted(name) for name in df.columns]
        task_id = F.col("_first_task") + salt(columns, F.col("_files"))
        assigned = df.join(
            task_ranges, F.col(table.partition).eqNullSafe(F.col("_value"))
        )
        assigned = assigned.select(*columns, task_id.cast("int").alias("_task"))
        return assigned.repartitionById(sum(target_counts.values()), "_task").drop(
            "_task"
        )

    table.rewrite_partitions(
        table.read().where(table.holds(target_counts)), repartition_by_file
    )
