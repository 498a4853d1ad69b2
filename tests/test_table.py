from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.compaction import compact
from ordermill.schemas import INT, LONG, STRING, build_schema
from ordermill.session import run_concurrently, scoped_settings
from ordermill.sources.frames import create_local_df
from ordermill.sources.ledger import Ledger
from ordermill.sources.table import Table
from ordermill.sources.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    supersede,
)
from tests.builders import DAY_1, DAY_2, DAY_3, data_files, crash_before_write
from tests.comparison import assert_same_rows, collect_rows

SCHEMA = build_schema(load_date=STRING, n=INT)
ROWS = [(DAY_1, 1), (DAY_2, 2), (DAY_2, 2), (None, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA)
    table.append(create_local_df(spark, ROWS, SCHEMA))
    return table


def test_append_preserves_existing_files_and_arbitrary_partition_values(spark, table):
    original_files = data_files(table)
    new_rows = [(DAY_1, 3), ("by hand: 50%/é", 4), ("007", 5)]
    table.append(create_local_df(spark, new_rows, SCHEMA))
    assert table.read().schema == SCHEMA
    assert_same_rows(table.read(), ROWS + new_rows)
    assert original_files < data_files(table)


def test_reading_missing_table_raises_unless_using_read_or_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"), SCHEMA)
    assert missing_table.read_or_empty().isEmpty() and missing_table.files().isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        missing_table.read()


def test_read_range_prunes_partitions_outside_range(table):
    # Corrupt the partitions that should be pruned, so reading them would fail.
    for file in data_files(table) - data_files(table, DAY_2):
        file.write_bytes(b"damaged")
    assert_same_rows(table.read_range(DAY_2, DAY_3), [(DAY_2, 2), (DAY_2, 2)])
    assert_same_rows(table.read_range("2030-01-01", "2030-12-31"), [])


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(spark, table, session_mode):
    original_files = data_files(table, DAY_1)
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.replace_partitions(create_local_df(spark, [(DAY_2, 9)], SCHEMA))
        assert_same_rows(table.read(), [(DAY_1, 1), (DAY_2, 9), (None, None)])

        partition_filter = table.holds({None, DAY_2, DAY_3})
        table.replace_where(
            partition_filter, create_local_df(spark, [(DAY_3, 3)], SCHEMA)
        )
        assert_same_rows(table.read(), [(DAY_1, 1), (DAY_3, 3)])
        assert data_files(table, DAY_1) == original_files

        table.replace(create_local_df(spark, [], SCHEMA))
        assert_same_rows(table.read(), [])


def test_failed_partition_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).select(F.lit(DAY_1), F.raise_error("no").cast("int"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace_partitions(failing_df.toDF(*SCHEMA.names))
    assert_same_rows(table.read(), ROWS)


def test_stream_started_on_empty_table_keeps_columns_aligned(spark, table, tmp_path):
    table.replace(create_local_df(spark, [], SCHEMA))
    writer = table.stream().writeStream.format("memory").queryName("streamed")
    query = writer.start(checkpointLocation=str(tmp_path / "progress"))
    try:
        table.append(create_local_df(spark, ROWS, SCHEMA))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spark.table("streamed"), ROWS)


def test_compaction_preserves_rows_and_extra_columns_and_skips_compact_partitions(
    spark, table
):
    extended_table = Table(spark, table.path, build_schema(SCHEMA, note=STRING))
    new_rows = [(DAY_2, 2, "new"), (None, 7, None)]
    extended_table.append(create_local_df(spark, new_rows, extended_table.schema))
    original_files = data_files(table, DAY_1)
    compact(table)
    assert_same_rows(extended_table.read(), [(*row, None) for row in ROWS] + new_rows)
    assert len(data_files(table)) == 3 and data_files(table, DAY_1) == original_files


def test_compaction_splits_large_partition_into_files_near_target_size(spark, table):
    large_df = spark.range(60_000, numPartitions=12).select(F.lit(DAY_3), F.hash("id"))
    table.append(large_df.toDF(*SCHEMA.names), layout=lambda df: df)
    compact(table, target_file_bytes=100_000)
    sizes = [file.stat().st_size for file in data_files(table, DAY_3)]
    assert len(sizes) == 3 and all(50_000 < size < 100_000 for size in sizes)
    assert table.read().count() == 60_000 + len(ROWS)


def test_compaction_recovers_from_crash_during_swap_without_data_loss(spark, table):
    table.append(create_local_df(spark, ROWS, SCHEMA))
    with crash_before_write(table):
        compact(table)
    # Worst case: a partition's old files are deleted but the compacted file is not yet in place.
    for file in data_files(table, DAY_2):
        file.unlink()
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    compact(table)
    assert_same_rows(table.read(), ROWS * 2)
    assert len(data_files(table)) == 3

    table.append(create_local_df(spark, ROWS, SCHEMA))
    table.finish_rewrites()
    assert_same_rows(table.read(), ROWS * 3)


def test_ledger_compacts_its_files_and_is_excluded_from_table_reads(spark, table):
    ledger = Ledger(table, build_schema(id=LONG), max_files=2)
    for entry_id in range(3):
        ledger.record(spark.range(entry_id, entry_id + 1))
    assert len(list(Path(ledger.path).glob("*.parquet"))) == 1
    assert_same_rows(ledger.pending(spark.range(4)), [(3,)])
    assert_same_rows(table.read(), ROWS)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        f"/{Path(get_shared_folder(spark)).name}/" in file
        for file in materialized_df.inputFiles()
    )


def test_supersede_deletes_previous_result_folder(spark):
    previous_df = materialize(spark.range(3), "numbers")
    [file, *_] = previous_df.inputFiles()
    assert collect_rows(
        supersede(previous_df, previous_df.where("id = 1"), "numbers")
    ) == [(1,)]
    assert not Path(file.removeprefix("file:")).parent.exists()


def test_scratch_scope_deletes_materialized_results_on_exit(spark):
    with scratch_scope():
        [file, *_] = materialize(spark.range(3), "numbers").inputFiles()
    assert not Path(file.removeprefix("file:")).parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def test_scoped_settings_persist_until_outermost_scope_exits(spark):
    setting = {"spark.ordermill.example": "on"}
    with scoped_settings(spark, setting):
        with scoped_settings(spark, setting):
            pass
        assert spark.conf.get("spark.ordermill.example") == "on"
    assert spark.conf.get("spark.ordermill.example", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
