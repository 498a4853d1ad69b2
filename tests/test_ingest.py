"""Tests for raw-to-bronze ingestion. All malformed lines are synthetic."""

import gzip
import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from ordermill.jobs.end_to_end import ingest_lake
from ordermill.jobs.ingest import ingest_new_files
from ordermill.plans.lineage import IngestRun
from ordermill.quality.feeds import extract_undeclared_values
from ordermill.schemas import FEEDS
from ordermill.session import scoped_settings
from ordermill.sources.ledger import Ledger
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    DEFAULT_ORDER,
    DEFAULT_PRODUCT,
    data_files,
    write_raw_file,
    stopping_at,
    crash_before_write,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def delivered(lake):
    write_raw_file(lake, "orders", DAY_1, DEFAULT_ORDER, DEFAULT_ORDER)
    write_raw_file(lake, "products", DAY_1, DEFAULT_PRODUCT)
    return lake


def collect_bronze_rows(lake, *columns):
    return [
        row
        for feed in FEEDS
        for row in collect_rows(lake.bronze(feed).read(), *columns)
    ]


def test_ingests_raw_records_with_lineage_columns(delivered):
    file_name = "päck 1+1%20.json"
    write_raw_file(
        delivered,
        "orders",
        "unknown",
        {"order_id": " o2 "},
        "",
        " \t",
        "{broken",
        name=file_name,
    )
    ingest_lake(delivered, "run_1", clock=NOON)
    bronze_df = delivered.bronze("orders").read()
    assert_same_rows(
        bronze_df.select("order_id", "source_file_name", "load_date", "corrupt_record"),
        [
            ("O1", "a.json", DAY_1, None),
            ("O1", "a.json", DAY_1, None),
            (" o2 ", file_name, None, None),
            (None, file_name, None, "{broken"),
        ],
    )
    run_metadata = set(
        collect_bronze_rows(delivered, "ingestion_timestamp", "pipeline_run_id")
    )
    assert run_metadata == {(NOON.replace(tzinfo=None), "run_1")}


def test_static_load_date_accepts_arbitrary_string(delivered):
    ingest_lake(
        delivered, "run_1", load_date_mode="STATIC", load_date_value="manual reload"
    )
    assert set(collect_bronze_rows(delivered, "load_date")) == {("manual reload",)}


def test_feeds_share_one_system_clock_timestamp(delivered):
    start_time = datetime.now(UTC)
    ingest_lake(delivered, "run_1", load_date_mode="CURRENT_DATE")
    [(ingested_at, load_date)] = set(
        collect_bronze_rows(delivered, "ingestion_timestamp", "load_date")
    )
    assert start_time <= ingested_at.replace(tzinfo=UTC) <= datetime.now(UTC)
    assert load_date == ingested_at.date().isoformat()


def test_current_date_mode_uses_utc_date(spark):
    clock = datetime(2026, 3, 2, 1, tzinfo=timezone(timedelta(hours=9)))
    load_date_col = IngestRun("run_1", "CURRENT_DATE", clock=clock).load_date()
    assert collect_rows(spark.range(1).select(load_date_col)) == [(DAY_1,)]


@pytest.mark.parametrize(
    ("mode", "value"),
    [("STATIC", None), ("STATIC", ""), ("from_path", None), ("", DAY_1)],
)
def test_invalid_load_date_mode_raises_before_reading(lake, mode, value):
    with pytest.raises(ValueError, match="oad date mode"):
        ingest_lake(lake, "run_1", load_date_mode=mode, load_date_value=value)


def test_default_rerun_appends_duplicates_and_preserves_existing_rows(delivered):
    ingest_lake(delivered, "run_1")
    first_run_files = data_files(delivered.bronze("orders"))
    ingest_lake(delivered, "run_2")
    assert (
        sorted(collect_bronze_rows(delivered, "pipeline_run_id"))
        == [("run_1",)] * 3 + [("run_2",)] * 3
    )
    assert first_run_files < data_files(delivered.bronze("orders"))


def test_restart_between_feed_writes_ingests_each_file_once(delivered):
    with crash_before_write(delivered.bronze("products")):
        ingest_lake(delivered, "run_1", only_new=True)
    order_files = data_files(delivered.bronze("orders"))
    for run_id in ("run_2", "run_3"):
        ingest_lake(delivered, run_id, only_new=True)
    assert collect_bronze_rows(delivered, "pipeline_run_id") == [
        ("run_1",),
        ("run_1",),
        ("run_2",),
    ]
    assert data_files(delivered.bronze("orders")) == order_files


def test_restart_completes_partially_ingested_file(spark, lake):
    write_raw_file(lake, "orders", DAY_1, *[DEFAULT_ORDER] * 20, "{broken")
    source_path = lake.path("raw", "orders")
    bronze_table = lake.bronze("orders")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with stopping_at(Ledger, "record"):
            ingest_new_files(source_path, bronze_table, IngestRun("run_1"))
    file_to_delete, *remaining_files = sorted(data_files(bronze_table))
    file_to_delete.unlink()
    ingest_new_files(source_path, bronze_table, IngestRun("run_2"))
    expected = [("O1", DAY_1)] * 20 + [(None, DAY_1)]
    assert_same_rows(bronze_table.read().select("order_id", "load_date"), expected)
    assert remaining_files and set(remaining_files) < data_files(bronze_table)


def test_identical_content_at_new_path_is_ingested(delivered):
    ingest_lake(delivered, "run_1")
    write_raw_file(delivered, "orders", DAY_2, DEFAULT_ORDER, DEFAULT_ORDER)
    ingest_lake(delivered, "run_2", only_new=True)
    bronze_df = delivered.bronze("orders").read().select("load_date", "pipeline_run_id")
    assert_same_rows(bronze_df, [(DAY_1, "run_1"), (DAY_2, "run_2")] * 2)


def test_schema_inference_preserves_values_under_schema_drift(lake):
    lines_by_date = {
        DAY_1: [
            {
                "n": 1,
                "tags": [{"ID": 1, "id": None}, {"id": 2.5}],
                "empty": {},
                "a.b": True,
            }
        ],
        DAY_2: [
            {"n": "one", "ship": {"town": "X"}, "tags": []},
            '{"n": [1.50]}',
            "{broken",
        ],
    }
    bronze_table = lake.bronze("orders")
    for load_date, lines in lines_by_date.items():
        write_raw_file(lake, "orders", load_date, *lines)
        with stopping_at(Ledger, "record"):
            ingest_new_files(
                lake.path("raw", "orders"),
                bronze_table,
                IngestRun(load_date),
                infer=True,
            )
    assert_same_rows(
        extract_undeclared_values(bronze_table).select(
            "pipeline_run_id", "field_path", "text_value", "number_value"
        ),
        [
            (DAY_1, "n", None, 1.0),
            (DAY_1, "tags.1.ID", None, 1.0),
            (DAY_1, "tags.2.id", None, 2.5),
            (DAY_1, "a.b", "true", None),
            (DAY_2, "n", "one", None),
            (DAY_2, "n", "[1.50]", None),
            (DAY_2, "ship.town", "X", None),
        ],
    )
    assert_same_rows(
        bronze_table.read().select("corrupt_record"), [(None,)] * 3 + [("{broken",)]
    )


def test_skips_partitions_without_new_files(lake):
    source_path = lake.path("raw", "orders")
    bronze_table = lake.bronze("orders")
    write_raw_file(lake, "orders", DAY_1, name="old.json.gz")
    [old_file] = Path(source_path).rglob("*.gz")
    old_file.write_bytes(gzip.compress(json.dumps(DEFAULT_ORDER).encode()))
    ingest_new_files(source_path, bronze_table, IngestRun("run_1"))
    # Corrupt the ingested file so the job fails if it reads it again.
    old_file.write_bytes(b"no longer compressed")
    write_raw_file(lake, "orders", DAY_2, DEFAULT_ORDER)
    ingest_new_files(source_path, bronze_table, IngestRun("run_2"))
    assert bronze_table.read().count() == 2
